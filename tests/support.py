"""Helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from herdpool.sources.tables import SCHEMAS, table_path
from herdpool.template import CHECKLIST_COLUMNS

# Disable automatic broadcast joins and lower AQE thresholds so a few thousand rows behave like a large table.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(name: str, records: Iterable[Mapping], **defaults) -> pa.Table:
    """Build an Arrow table with the named schema. ``row_id`` counts from 1 unless given; other columns default to null."""
    rows = [
        {"row_id": row_id, **defaults, **record}
        for row_id, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(
    spark: SparkSession, name: str, records: Iterable[Mapping], **defaults
) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(name, records, **defaults), SCHEMAS[name]
    )


def make_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_status_record(
    entry_id: int, study_seq: int, saved_at: str, **statuses
) -> dict:
    """Build a checklist Status record with every sheet completed unless overridden in ``statuses``."""
    keys = {
        "entry_id": entry_id,
        "study_seq": study_seq,
        "saved_at": utc_timestamp(saved_at),
        "row_label": "Status",
    }
    return {**keys, **dict.fromkeys(CHECKLIST_COLUMNS, "Completed"), **statuses}


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of a data folder."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats to about nine digits."""
    actual_items, expected_items = (
        [f"{field.name} {field.type}" for field in side.schema]
        for side in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    ), f"{actual_items} instead of {expected_items}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    if len(actual_rows) != len(expected_rows):
        actual_items = Counter(map(_sort_key, actual_rows))
        expected_items = Counter(map(_sort_key, expected_rows))
        extra = list(actual_items - expected_items)[:3]
        missing = list(expected_items - actual_items)[:3]
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}; surplus {extra}; missing {missing}"
        )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(own: object, other: object) -> bool:
    if isinstance(own, float) and isinstance(other, float):
        return math.isclose(own, other, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(own) and math.isnan(other)
        )
    return own == other


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        (
            (False, 0)
            if value is None
            else (True, 0 if isinstance(value, float) else _to_comparable(value))
        )
        for value in row
    )
    return exact_key, tuple(
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    )


def _to_comparable(value: object) -> object:
    return repr(value) if isinstance(value, (list, dict)) else value


def _sorted_rows(result: pa.Table) -> list[tuple]:
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_sort_key
    )
