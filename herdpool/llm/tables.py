"""Read the tables in a corpus directory. Each is a Parquet file or directory named ``<table>.parquet``.

=============  ==========================================================
documents      ``doc_id, text, lang, source, n_chars``
labels         ``doc_id, quality, toxic``: 0 or 1, for some documents
embeddings     ``vec_id, embedding``
pages          ``page_id, url, html``
conversations  ``conv_id, turn, role, text``
=============  ==========================================================
"""

from pyspark.sql import DataFrame, SparkSession

from herdpool.sources.tables import table_path
from herdpool.storage.files import literal_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))
