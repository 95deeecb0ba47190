"""BPE encoding and decoding of a corpus, using a precompiled lexicon of its frequent words.

Spark counts words across all documents. The most frequent are encoded once and compiled with their token ids into a
:mod:`~herdpool.llm.transducer`, which every executor fetches once and memory-maps. Tasks look up each distinct word
of a batch and run BPE merges only for words missing from the lexicon. Document text is never shuffled.
"""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length

from herdpool.llm.expressions import text_or_empty
from herdpool.llm.ragged import split_batches_by_size
from herdpool.llm.tokenizer import LONG_WORD_BYTES, WordTokenizer
from herdpool.llm.transducer import Transducer, compile_transducer
from herdpool.storage import files
from herdpool.storage.scratch import Workspace, scratch_folder

LEXICON_WORDS = 200_000
# Break-even point: compiling a word costs about as much as BPE-encoding it this many times.
LEXICON_MIN_COUNT = 8

# Only words above a relative frequency threshold are ranked, giving at most this many candidates per lexicon entry.
_RANKED_PER_WORD = 100
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


def count_words(docs_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Count the occurrences (``n``) of each normalised ``word`` in the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            yield pa.record_batch(
                list(tokenizer.count_words(batch["text"])), ["word", "n"]
            )

    batch_counts_df = docs_df.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "word string, n bigint"
    )
    return batch_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(
    docs_df: DataFrame,
    tokenizer: WordTokenizer,
    folder: str | None = None,
    max_words: int = LEXICON_WORDS,
    min_count: int = LEXICON_MIN_COUNT,
) -> str:
    """Compile the most frequent words of ``text`` into a new file in a shared folder, and return its path.

    The file is reusable for any corpus with the same tokenizer. Without ``folder``, it lasts until the application ends.
    ``max_words`` limits the data collected and sent to executors. It affects encoding speed, but not the token ids.
    """
    spark = docs_df.sparkSession
    is_candidate = (col("n") >= min_count) & (octet_length("word") <= LONG_WORD_BYTES)
    with Workspace(spark) as workspace:
        counts_df = workspace.keep(count_words(docs_df, tokenizer).filter(is_candidate))
        count_threshold = (counts_df.agg(F.sum("n")).first()[0] or 0) // (
            _RANKED_PER_WORD * max(max_words, 1)
        )
        top_words_df = (
            counts_df.filter(col("n") >= count_threshold)
            .orderBy(desc("n"), "word")
            .limit(max_words)
        )
        words = top_words_df.toArrow()["word"].combine_chunks().cast(pa.string())
    path = (
        f"{folder or scratch_folder(spark, 'lexicon')}/lexicon-{uuid.uuid4().hex}.arrow"
    )
    entries = zip(words.to_pylist(), tokenizer.encode_words(words).to_pylist())
    files.create_file(spark, path, compile_transducer(entries))
    return files.qualify_path(spark, path)


def encode_documents(
    docs_df: DataFrame, tokenizer: WordTokenizer, lexicon_path: str | None = None
) -> DataFrame:
    """Tokenize the full ``text`` of each row, returning ``doc_id`` and token ``ids``.

    ``lexicon_path`` comes from :func:`compile_lexicon`; by default a lexicon is compiled from ``docs_df``. Null, empty
    or blank text has no tokens. Texts and words may have any length. Null document ids and duplicate rows are preserved.
    """
    return map_encoded(
        docs_df, tokenizer, lambda batch: batch, _ENCODED_SCHEMA, lexicon_path
    )


def round_trip(
    docs_df: DataFrame, tokenizer: WordTokenizer, lexicon_path: str | None = None
) -> DataFrame:
    """Encode as in :func:`encode_documents` and add a ``decoded`` column showing the text that a model receives."""

    def append_decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("decoded", tokenizer.decode(batch["ids"]))

    return map_encoded(
        docs_df,
        tokenizer,
        append_decoded,
        f"{_ENCODED_SCHEMA}, decoded string",
        lexicon_path,
    )


def map_encoded(
    docs_df: DataFrame,
    tokenizer: WordTokenizer,
    transform_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    lexicon_path: str | None = None,
) -> DataFrame:
    """Encode as in :func:`encode_documents` and apply ``transform_batch`` to each batch in the same Python worker.

    A separate Python step would need a second worker per task and copy all token ids through the JVM.
    """
    lexicon_path = lexicon_path or compile_lexicon(docs_df, tokenizer)
    docs_df.sparkSession.sparkContext.addFile(lexicon_path)
    file_name = lexicon_path.rpartition("/")[2]

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = Transducer(SparkFiles.get(file_name))
        for batch in split_batches_by_size(batches, "text"):
            token_ids = tokenizer.encode(batch["text"], transducer)
            yield transform_batch(
                pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})
            )

    return docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(encode_partition, schema)


def decode_tokens(token_ids: Column | str, tokenizer: WordTokenizer) -> Column:
    """Decode a column of token ids to text, including special tokens. Null decodes to an empty string."""

    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(batch)

    return decode(token_ids)


def token_count(text: Column, tokenizer: WordTokenizer) -> Column:
    """Count the tokens in each value of a text column. The column must not contain nulls."""

    @arrow_udf("int")
    def count(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [tokenizer.encode(batch["text"]).value_lengths() for batch in batches]
        )

    return count(text)
