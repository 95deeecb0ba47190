"""Generic, schema-driven operators that work on any table."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StringType, TimestampType

from herdpool.functions.text import normalise_name, quoted
from herdpool.functions.times import utc_clock

# Normalised names of lineage columns. Older exports used the legacy list, which misspells both run ids with
# an extra "e", so gateRunId and ingestRunId were not dropped from those exports.
LEGACY_LINEAGE_NAMES = (
    "sequence",
    "workbookfile",
    "workbookpath",
    "gateruneid",
    "ingestruneid",
    "ingestid",
)
LINEAGE_NAMES = (*LEGACY_LINEAGE_NAMES, "gaterunid", "ingestrunid")


def add_lineage(df: DataFrame, gate_run_id: str, ingest_run_id: str) -> DataFrame:
    """Append the five lineage columns. The input must already have ``workbook_file`` and ``workbook_path``."""
    workbook_cols = ["workbook_file", "workbook_path"]
    return df.select(
        *(quoted(name) for name in df.columns if name not in workbook_cols),
        col("study_seq").alias("sequence"),
        *workbook_cols,
        lit(gate_run_id).alias("gate_run_id"),
        lit(ingest_run_id).alias("ingest_run_id"),
    )


def drop_lineage_columns(
    df: DataFrame, names: Collection[str] = LINEAGE_NAMES, keep: Collection[str] = ()
) -> DataFrame:
    """Drop the lineage columns, ignoring case and punctuation, except those listed verbatim in ``keep``."""
    return df.select(
        *(
            quoted(name)
            for name in df.columns
            if name in keep or normalise_name(name) not in names
        )
    )


def timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Convert timezone-aware timestamp columns to timezone-naive UTC, as spreadsheets require."""
    return df.select(
        *(
            (
                utc_clock(quoted(field.name)).alias(field.name)
                if isinstance(field.dataType, TimestampType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def prepare_for_analysis(df: DataFrame) -> DataFrame:
    """Prepare a shared table for recipients by dropping lineage columns and converting timestamps to UTC."""
    return timestamps_to_utc(drop_lineage_columns(df))


def union_parts(parts: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union the parts of a table by column name, keeping duplicates.

    Numeric types are widened as needed, and a column that is a string in any part is cast to string. Parts must
    have the same set of columns unless ``allow_missing`` is set, which fills missing columns with nulls.
    """
    parts = list(parts)
    if not parts:
        raise ValueError("There are no parts to stack.")
    column_sets = [set(part.columns) for part in parts]
    missing_cols = set.union(*column_sets) - set.intersection(*column_sets)
    if missing_cols and not allow_missing:
        raise ValueError(
            f"Some parts lack the columns {', '.join(sorted(missing_cols))}."
        )

    string_cols = {
        field.name
        for part in parts
        for field in part.schema
        if isinstance(field.dataType, StringType)
    }
    parts = [_cast_to_string(part, string_cols) for part in parts]
    # Union pairwise to keep the query plan shallow, even with many parts.
    while len(parts) > 1:
        unioned = [
            first.unionByName(second, allow_missing)
            for first, second in zip(parts[::2], parts[1::2])
        ]
        parts = unioned + parts[2 * len(unioned) :]
    return parts[0]


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``stem``, ``list_no``, ``n_rows`` and ``n_cols``."""
    return union_parts(
        table.select(
            lit(stem).alias("stem"),
            lit(list_no).alias("list_no"),
            count("*").alias("n_rows"),
            lit(len(table.columns)).alias("n_cols"),
        )
        for list_no, (stem, table) in enumerate(tables.items(), start=1)
    )


def _cast_to_string(df: DataFrame, names: Collection[str]) -> DataFrame:
    cols_to_cast = [
        name for name, data_type in df.dtypes if name in names and data_type != "string"
    ]
    return (
        df.withColumns(
            {name: col(quoted(name)).cast("string") for name in cols_to_cast}
        )
        if cols_to_cast
        else df
    )
