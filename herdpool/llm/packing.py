"""Pack tokenised documents into full sequences with balanced training cost.

With attention masked per document, a piece of n tokens costs ``n + n**2 / attention_parity``. Spark distributes
pieces round-robin into bounded-size pools. Within a pool, pieces are assigned longest first to the lowest-cost
sequence with enough free capacity. A piece that fits nowhere is split, so each pool wastes less than one sequence.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from herdpool.llm.bpe import map_encoded
from herdpool.llm.expressions import text_or_empty
from herdpool.llm.ragged import list_offsets, lengths_to_offsets
from herdpool.llm.tokenizer import WordTokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# The length at which attention costs as much as the dense layers: six times a model width of 1,024.
ATTENTION_PARITY = 6144
POOL_BYTES = 16 << 20
# With many more partitions than this, shuffle block overhead dominates.
MAX_TASKS = 50_000

# Token ids are stored in the format that training loaders memory-map: little-endian unsigned 32-bit integers.
_ID = np.dtype("<u4")
# Per-document overhead in a pool, on top of the text itself.
_OVERHEAD_BYTES = 64
# Token ids take more space than their text. A pool is flushed once it reaches this multiple of its target size.
_POOL_HEADROOM_FACTOR = 2
_SPLIT_SCHEMA = "doc_id bigint, doc_tokens bigint, start bigint, ids binary"
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class Placement(NamedTuple):
    """Assignment of an item's tokens ``[start, start + length)`` to position ``offset`` in a sequence."""

    item: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    attention_parity: float = ATTENTION_PARITY,
    pool_bytes: int = POOL_BYTES,
    max_tasks: int = MAX_TASKS,
    lexicon: str | None = None,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers. Every token belongs to
    exactly one piece, and pieces are contiguous. Sequence ids are unique but not necessarily consecutive.

    Each pool holds about ``pool_bytes`` of text. Beyond ``max_tasks`` pools, a task packs several sequentially.

    Null or empty text produces only ``end_id``, and long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Equal-length pieces are ordered by a hash of their
    ``doc_id``, and cost ties go to the lower sequence index. Empty input returns an empty result.
    """
    n_bytes = (
        docs.agg(F.sum(octet_length(text_or_empty()) + _OVERHEAD_BYTES)).first()[0] or 1
    )
    n_pools = -(-n_bytes // pool_bytes)
    n_tasks = min(n_pools, max_tasks)
    pack = partial(
        _pack_pools,
        n_tasks=n_tasks,
        pool_bytes=pool_bytes,
        capacity=capacity,
        parity=attention_parity,
    )
    return (
        map_encoded(
            docs,
            tokenizer,
            partial(_split_documents, capacity=capacity, end_id=end_id),
            _SPLIT_SCHEMA,
            lexicon,
        )
        # Round-robin partitioning avoids key skew and gives every task the same mix of lengths and sources.
        .repartition(n_tasks)
        # Shuffle order is nondeterministic. Sorting by hash mixes rows and makes retries produce the same sequences.
        .sortWithinPartitions(xxhash64("doc_id", "start"), "doc_tokens", "ids")
        .withColumn("task", spark_partition_id())
        .mapInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pad_id: int = 0,
    attention_parity: float = ATTENTION_PARITY,
) -> DataFrame:
    """Concatenate pieces into training rows: ``sequence_id``, padded ``ids``, piece ``lengths`` and total ``cost``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    length = col("length")
    n_tokens = col("n_tokens")
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces"),
            F.sum(length).alias("n_tokens"),
            F.sum(length + length * length / attention_parity).alias("cost"),
        )
        .select(
            "sequence_id",
            rpad(
                ids, padded_length * _ID.itemsize, lit(np.array(pad_id, _ID).tobytes())
            ).alias("ids"),
            col("pieces.length").alias("lengths"),
            "cost",
        )
    )


def balance_sequences(
    lengths: Sequence[int], capacity: int, attention_parity: float = ATTENTION_PARITY
) -> list[Placement]:
    """Pack items into the fewest possible sequences, assigning them longest first to the lowest-cost sequence."""
    n_sequences = -(-sum(lengths) // capacity)
    used_tokens = [0] * n_sequences
    costs = [0.0] * n_sequences
    items = sorted((-length, item, 0) for item, length in enumerate(lengths))
    # Sequences stay in ``deferred_heap``, most free capacity first, until the items are short enough to fit again.
    cost_heap = [(0.0, sequence) for sequence in range(n_sequences)]
    deferred_heap = []
    placements = []
    while items:
        negated_length, item, start = heapq.heappop(items)
        length = -negated_length
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            _, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or deferred_heap)
        n_placed = min(length, capacity - used_tokens[sequence])
        if n_placed < length:
            heapq.heappush(items, (n_placed - length, item, start + n_placed))
        placements.append(
            Placement(item, start, n_placed, sequence, used_tokens[sequence])
        )
        used_tokens[sequence] += n_placed
        costs[sequence] += n_placed + n_placed * n_placed / attention_parity
        heapq.heappush(deferred_heap, (used_tokens[sequence], sequence))
    return placements


def _split_documents(
    batch: pa.RecordBatch, capacity: int, end_id: int
) -> pa.RecordBatch:
    """Append ``end_id`` to each document and split it into pieces of ``capacity`` tokens plus a remainder."""
    offsets = list_offsets(batch["ids"])
    ids = np.insert(batch["ids"].flatten().to_numpy(), offsets[1:], end_id).astype(_ID)
    doc_tokens = np.diff(offsets).astype(np.int64) + 1
    n_pieces = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
    start = (np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]) * capacity
    byte_offsets = lengths_to_offsets(
        np.minimum(doc_tokens[doc_idx] - start, capacity) * _ID.itemsize
    )
    pieces = pa.Array.from_buffers(
        pa.binary(), len(doc_idx), [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "doc_tokens": doc_tokens[doc_idx],
            "start": start,
            "ids": pieces,
        }
    )


def _pack_pools(
    batches: Iterator[pa.RecordBatch],
    n_tasks: int,
    pool_bytes: int,
    capacity: int,
    parity: float,
) -> Iterator[pa.RecordBatch]:
    n_sequences = 0
    for pool in _split_into_pools(batches, _POOL_HEADROOM_FACTOR * pool_bytes):
        lengths = pc.binary_length(pool["ids"]).to_numpy() // _ID.itemsize
        placements = sorted(
            balance_sequences(lengths.tolist(), capacity, parity),
            key=attrgetter("sequence", "offset"),
        )
        rows, start, length, sequence, offset = np.array(placements).T
        ids = pool["ids"].to_pylist()
        spans = zip(
            rows.tolist(),
            (start * _ID.itemsize).tolist(),
            ((start + length) * _ID.itemsize).tolist(),
        )
        pieces = {
            "doc_id": pool["doc_id"].take(rows),
            "start": pool["start"].to_numpy()[rows] + start,
            "length": length,
            "doc_tokens": pool["doc_tokens"].take(rows),
            "sequence_id": (n_sequences + sequence) * n_tasks + pool["task"][0].as_py(),
            "offset": offset,
            "ids": pa.array(
                [ids[row][byte_start:byte_end] for row, byte_start, byte_end in spans],
                pa.binary(),
            ),
        }
        n_sequences += sequence[-1] + 1
        yield from pa.table(pieces).to_batches()


def _split_into_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Group a partition's pieces into tables of about ``max_bytes``, exceeding it by at most one piece."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["ids"]).to_numpy() + _OVERHEAD_BYTES
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)
