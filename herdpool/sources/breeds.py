"""Readers for the breed list CSV: one header row, then records of name, 3-letter code, 2-letter code and annex label."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv

from herdpool.operators.vocabulary import BREED_FIELDS, clean_vocabulary
from herdpool.storage.files import literal_path

# Map fields by position, because headers can contain byte order marks and non-breaking spaces.
_SCHEMA = ", ".join(f"{name} string" for name in BREED_FIELDS)
_DIALECT = {"quote": '"', "escape": '"'}


def load_breed_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read the breed list from a CSV file."""
    reader = spark.read.schema(_SCHEMA).options(
        header=True, multiLine=True, encoding="UTF-8", **_DIALECT
    )
    return clean_vocabulary(reader.csv(literal_path(path)))


def parse_breed_lines(lines: DataFrame) -> DataFrame:
    """Parse the breed list from a DataFrame of raw CSV lines (``line_no``, ``line_text``), keeping ``line_no``."""
    header = lines.agg(F.min("line_no").alias("line_no"))
    records = lines.filter(col("line_text") != "").join(header, "line_no", "left_anti")
    parsed = records.select(
        "line_no", from_csv("line_text", _SCHEMA, _DIALECT).alias("fields")
    )
    return clean_vocabulary(parsed.select("line_no", "fields.*"))
