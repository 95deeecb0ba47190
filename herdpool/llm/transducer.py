"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored in a memory-mapped file.

An arc consumes one byte and emits the ids common to all words that pass through it, so ids are emitted as early as
possible. States with identical arcs are merged, so words share suffixes as well as prefixes (Mihov and Maurel, 2001).
Arcs are stored in a double array: a state is an offset, and its arc for a byte is in row ``state + byte`` if that
row's label equals the byte. The file is a single Arrow record batch, so all workers on a machine share memory pages.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from herdpool.llm.ragged import expand, flatten_bytes, group_into_lists

# Word terminator. This byte never occurs in valid UTF-8.
_END_OF_WORD = b"\xff"
_NO_ARC = -1
# Free rows more than this far behind the latest state are no longer searched, so placing a state takes constant time.
_LOOKBACK_ROWS = 512

_Entry = tuple[bytes, tuple[int, ...]]
_Arc = tuple[int, int, tuple[int, ...]]


def compile_transducer(entries: Iterable[tuple[str, Sequence[int]]]) -> bytes:
    """Compile distinct words and their token ids into a transducer, serialized as an Arrow IPC file."""
    states = _StateRegistry()
    sorted_entries = sorted(
        (word.encode() + _END_OF_WORD, tuple(ids)) for word, ids in entries
    )
    root = states.intern(_build_arcs(sorted_entries, 0, states))

    n_rows = max(states.offsets.values()) + 256
    labels = [_NO_ARC] * n_rows
    targets = [0] * n_rows
    outputs = [()] * n_rows
    for arcs, offset in states.offsets.items():
        for label, target, ids in arcs:
            labels[offset + label], targets[offset + label], outputs[offset + label] = (
                label,
                target,
                ids,
            )
    fields = {"label": pa.int16(), "target": pa.int32(), "ids": pa.list_(pa.int32())}
    schema = pa.schema(
        fields, {"root": str(root), "n_states": str(len(states.offsets))}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, schema) as writer:
        writer.write_batch(pa.record_batch([labels, targets, outputs], schema=schema))
    return sink.getvalue().to_pybytes()


class Transducer:
    """A compiled transducer, memory-mapped from a local file."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self.n_states = int(arcs.schema.metadata[b"n_states"])
        self._root = int(arcs.schema.metadata[b"root"])
        self._labels = arcs["label"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._ids = arcs["ids"]

    def translate(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and each word's token ids (empty for unknown words).

        The lookup is vectorized across words and advances one byte per iteration.
        """
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words.cast(pa.binary()), b"", _END_OF_WORD)
        )
        id_offsets = self._ids.offsets.to_numpy()
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words))
        position = offsets[:-1]
        state = np.full(len(words), self._root)
        output_rows = [active[:0]]
        output_arcs = [state[:0]]
        while len(active):
            byte = data[position]
            arc = state + byte
            has_arc = self._labels[arc] == byte
            at_end = byte == _END_OF_WORD[0]
            emitting = np.flatnonzero(has_arc & (id_offsets[arc + 1] > id_offsets[arc]))
            output_rows.append(active[emitting])
            output_arcs.append(arc[emitting])
            is_known[active[has_arc & at_end]] = True
            remaining = np.flatnonzero(has_arc & ~at_end)
            active = active[remaining]
            position = position[remaining] + 1
            state = self._targets[arc[remaining]]
        rows = np.concatenate(output_rows)
        arcs = np.concatenate(output_arcs)
        return is_known, expand(
            group_into_lists(rows[is_known[rows]], arcs[is_known[rows]], len(words)),
            self._ids,
        )


class _StateRegistry:
    """Deduplicates states and assigns each the first offset where its arcs fit into free rows."""

    def __init__(self):
        self.offsets: dict[tuple[_Arc, ...], int] = {}
        # Two bitsets in which bit n represents row ``_origin + n``.
        self._origin = self._taken_rows = self._taken_offsets = 0

    def intern(self, arcs: tuple[_Arc, ...]) -> int:
        offset = self.offsets.get(arcs)
        if offset is None:
            offset = self.offsets[arcs] = self._place(arcs)
        return offset

    def _place(self, arcs: tuple[_Arc, ...]) -> int:
        blocked, label_mask = self._taken_offsets, 0
        for label, _, _ in arcs:
            blocked |= self._taken_rows >> label
            label_mask |= 1 << label
        first_free = (~blocked & (blocked + 1)).bit_length() - 1
        offset = self._origin + first_free
        window_shift = max(0, first_free - _LOOKBACK_ROWS)
        self._taken_offsets = (self._taken_offsets | 1 << first_free) >> window_shift
        self._taken_rows = (self._taken_rows | label_mask << first_free) >> window_shift
        self._origin += window_shift
        return offset


def _build_arcs(
    entries: Sequence[_Entry], depth: int, states: _StateRegistry
) -> tuple[_Arc, ...]:
    """Build the outgoing arcs for sorted entries that share a prefix of ``depth`` bytes.

    Each returned arc carries all token ids emitted from the root through that arc.
    """
    arcs = []
    for label, group in groupby(entries, key=lambda entry: entry[0][depth]):
        group = list(group)
        if len(group) == 1:
            (word, ids), target = group[0], states.intern(())
            for byte in word[:depth:-1]:
                target = states.intern(((byte, target, ()),))
        else:
            child_arcs = _build_arcs(group, depth + 1, states)
            ids = commonprefix([output for _, _, output in child_arcs])
            target = states.intern(
                tuple(
                    (byte, state, output[len(ids) :])
                    for byte, state, output in child_arcs
                )
            )
        arcs.append((label, target, ids))
    return tuple(arcs)
