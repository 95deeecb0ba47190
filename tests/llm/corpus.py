"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from herdpool.sources.tables import table_path
from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "_hash a.b blocks cell component conversation count digest document first group ids key label length line lines "
    "measures n node nodes pool position rank removed row score site size start template vector word"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as row tuples, without using Spark."""
    arrow_table = pq.read_table(table_path(data_dir, table), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_corpus_sql(data_dir: str, table: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against one table in a corpus directory."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.register(table, pq.read_table(table_path(data_dir, table)))
        return pa.table(connection.sql(sql))


def random_words(rng: Random, n_words: int) -> list[str]:
    """Generate words of two to eight random lowercase letters."""
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def random_sentence(rng: Random, n_words: int) -> str:
    """Generate a sentence of random words."""
    return " ".join(random_words(rng, n_words)).capitalize() + "."
