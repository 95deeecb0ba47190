"""Executor-side helpers for handling Arrow list and string arrays as flat NumPy arrays with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Splitting text into words takes about twelve times its size in memory.
BATCH_BYTES = 6 << 20


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in ``lists.flatten()``, followed by the end offset of the last list."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``strings``, which must not contain nulls."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_into_lists(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect values into one list per group id from 0 to ``n_groups - 1``, preserving input order."""
    offsets = lengths_to_offsets(np.bincount(group_ids, minlength=n_groups))
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(group_ids, kind="stable")]
    )


def expand(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """Replace each index in ``indices`` with the elements of ``lists[index]``."""
    selected = lists.take(indices.flatten())
    return pa.ListArray.from_arrays(
        list_offsets(selected)[list_offsets(indices)], selected.flatten()
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.ListArray, pa.StringArray]:
    """Split texts on ASCII whitespace. Return each text's chunk indices and the dictionary of distinct chunks."""
    chunks = pc.ascii_split_whitespace(texts.cast(pa.string()))
    values = chunks.flatten()
    offsets = list_offsets(chunks)
    is_nonempty = pc.greater(pc.binary_length(values), 0)
    if is_nonempty.false_count:
        values = values.filter(is_nonempty)
        offsets = lengths_to_offsets(np.asarray(is_nonempty))[offsets]
    encoded = values.dictionary_encode()
    return pa.ListArray.from_arrays(offsets, encoded.indices), encoded.dictionary


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so that the text in ``column`` exceeds ``BATCH_BYTES`` by at most one row per batch."""
    for batch in filter(len, batches):
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // BATCH_BYTES + 1, endpoint=False
        )
        boundaries = sorted(
            {*np.searchsorted(offsets, target_offsets).tolist(), len(batch)}
        )
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))
