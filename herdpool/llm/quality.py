"""Classify text quality with an :mod:`~herdpool.llm.additive_model` over document-level features.

Spark computes the features. Only the features are sent to Python, which scores each batch by summing table lookups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    broadcast,
    col,
    crc32,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_count,
    size,
    split,
    struct,
    xxhash64,
)

from herdpool.functions.planning import prevent_inlining
from herdpool.llm.additive_model import AdditiveModel, fit_additive_model
from herdpool.llm.expressions import let, text_or_empty
from herdpool.operators.skew import hash_sample

TRAINING_ROWS = 50_000
THRESHOLD = 0.5

# Character classes whose fraction of the text is used as a feature.
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": "[0-9]",
    "stops": "[.,;:]",
    "exclamations": "[!?]",
    "symbols": r"[#$%&*+<=>@\[\\\]^_`{|}~�]",
}


def extract_text_features(text: Column) -> Column:
    """Return a struct of language-agnostic numeric features. All features are 0 for empty text."""
    words = array_remove(split(text, r"\s"), "")
    lines = array_remove(split(text, "\n"), "")
    return let(
        words,
        lambda words: let(
            lines, lambda lines: _build_feature_struct(text, words, lines)
        ),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third evaluation split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from document ``text``, joining on ``doc_id``.

    At most ``max_rows`` labelled documents, sampled by a hash of their id, are broadcast and collected. Null ids and
    labels other than 0 and 1 are ignored, conflicting labels resolve to 0, and duplicate rows count once. If there
    are no labelled documents, the model always scores 0.5.
    """
    label = col("quality").cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
    )
    sample = hash_sample(valid_labels, max_rows, ["doc_id"])
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "label", inline(array(extract_text_features(col("text")))))
        .distinct()
    )
    table = (
        examples.orderBy(xxhash64(*examples.columns))
        .limit(max_rows)
        .drop("doc_id")
        .toArrow()
    )
    targets, *features = (column.to_numpy() for column in table.columns)
    return fit_additive_model(np.array(features).T, targets)


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full ``text`` is high quality.

    Null text is scored as an empty string, and there is no length limit. Null ids and duplicate rows are
    preserved. Empty input returns an empty result.
    """
    return _score_rows(docs, model).select("row.doc_id", "score")


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score_documents` score is at least ``threshold``, with all input columns."""
    return _score_rows(docs, model).filter(col("score") >= threshold).select("row.*")


def _score_rows(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                np.array([field.to_numpy() for field in features.flatten()]).T
            )
        )

    features_df = docs.select(
        struct("*").alias("row"),
        prevent_inlining(extract_text_features(text_or_empty())).alias("measures"),
    )
    return features_df.select("row", score("measures").alias("score"))


def _build_feature_struct(text: Column, words: Column, lines: Column) -> Column:
    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def duplicate_ratio(values: Column) -> Column:
        return ratio(size(values) - size(array_distinct(values)), size(values))

    n_bytes = octet_length(text)
    n_words = size(words)
    n_lines = size(lines)
    features = {
        "n_words": n_words,
        "bytes_per_word": ratio(n_bytes, n_words),
        "words_per_line": ratio(n_words, n_lines),
        "short_words": ratio(
            size(F.filter(words, lambda word: octet_length(word) <= 3)), n_words
        ),
        "repeated_words": duplicate_ratio(words),
        "stuttered_words": ratio(
            size(F.filter(words, lambda word, i: word == get(words, i - 1))), n_words
        ),
        "repeated_lines": duplicate_ratio(lines),
        "finished_lines": ratio(
            size(F.filter(lines, lambda line: line.endswith("."))), n_lines
        ),
        **{
            name: ratio(regexp_count(text, lit(pattern)), n_bytes)
            for name, pattern in _CHARACTER_CLASSES.items()
        },
    }
    return struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
