"""Named queries over a corpus directory. Each takes ``(spark, data_dir)`` and applies one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    sha2,
    size,
    sort_array,
)

from herdpool.llm import (
    bpe,
    jaccard,
    licenses,
    line_dedup,
    metric_tree,
    packing,
    projected_search,
    quality,
    style_tree,
)
from herdpool.llm.tables import read_corpus_table
from herdpool.llm.tokenizer import WordTokenizer


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return projected_search.approximate_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 neighbours by inner product for each embedding whose id is divisible by 50.

    Components are quantised in steps of 1/256, so scores are integers.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return metric_tree.exact_top_k(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5, scale=256
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = style_tree.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license and usage notice labels, with the word positions of base phrase matches."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.first_word").cast("bigint").alias("first_word"),
        array_max("mentions.first_word").cast("bigint").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~quality.is_held_out())
    scores = quality.score_documents(docs, quality.fit_quality_model(docs, labels))
    predicted = (col("score") >= quality.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        quality.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = WordTokenizer(tokenizer_file)
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, data_dir, "documents"), WordTokenizer(tokenizer_file)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and report the removed lines."""
    return line_dedup.line_dedup_report(read_corpus_table(spark, data_dir, "documents"))


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at an 85% Jaccard similarity threshold on 4-word shingles."""
    return jaccard.find_similarity_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, percent=85
    )
