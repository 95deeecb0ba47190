"""Parquet reader with schema evolution support."""

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from herdpool.operators.columns import union_parts
from herdpool.storage import files


def read_with_merged_schema(
    spark: SparkSession, paths: Sequence[str], **options: object
) -> DataFrame:
    """Read Parquet files or directories into one DataFrame, merging schemas and widening numeric types."""
    escaped_paths = list(map(files.literal_path, paths))
    try:
        return spark.read.parquet(*escaped_paths, mergeSchema=True, **options)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise

    # mergeSchema does not widen types, so read the footers on the executors and union one file per distinct schema.
    @arrow_udf("string")
    def read_footer_schema(batch: pa.Array) -> pa.Array:
        resolved_paths = map(files.task_filesystem, batch.to_pylist())
        return pa.array(
            [
                str(pq.read_schema(path, filesystem=fs).remove_metadata())
                for fs, path in resolved_paths
            ]
        )

    input_files = pa.table(
        {
            "path": list(
                map(unquote, spark.read.parquet(*escaped_paths, **options).inputFiles())
            )
        }
    )
    file_schemas = spark.createDataFrame(input_files).withColumn(
        "schema", read_footer_schema("path")
    )
    sample_paths = (
        file_schemas.groupBy("schema")
        .agg(F.min("path").alias("path"))
        .select("path")
        .collect()
    )
    sample_dfs = (
        spark.read.parquet(files.literal_path(path)) for (path,) in sorted(sample_paths)
    )
    return spark.read.schema(
        union_parts(sample_dfs, allow_missing=True).schema
    ).parquet(*escaped_paths, **options)
