"""A prefix tree (trie) of sorted sets that runs a Jaccard similarity join against many probe sets in one traversal.

Sets are sorted by shingle hash, a global order across the corpus, and each edge holds a sequence of shingles. The
traversal tracks each probe's overlap with the current path, so the overlap with a common prefix is computed once. A
probe is pruned from a subtree once the remaining shingles on either side cannot bring it to the threshold.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from herdpool.llm.ragged import lengths_to_offsets


class SetTrie:
    """Indexes ``sets[i]`` for each i in ``stored``; any of ``sets`` can be used as a probe. Sets must be non-empty.

    A shingle unique to one set cannot add to any overlap, so it is omitted from paths and only counts toward set size.
    """

    def __init__(self, sets: Sequence[np.ndarray], stored: Sequence[int]):
        self._sizes = np.array([len(shingle_set) for shingle_set in sets])
        _, shingles, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[shingles]
        ranks = (np.cumsum(counts > 1) - 1)[shingles[is_shared]]
        set_ids = np.repeat(np.arange(len(sets)), self._sizes)[is_shared]
        offsets = lengths_to_offsets(np.bincount(set_ids, minlength=len(sets)))
        self._paths = np.split(ranks, offsets[1:-1])
        self._ends = offsets[1:]
        self._memberships = set_ids << 32 | ranks
        self._bits = np.zeros((len(sets), ranks.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            self._bits.ravel(),
            set_ids * self._bits.shape[1] + (ranks >> 6),
            _rank_bitmask(ranks),
        )
        # In lexicographic order, the sets under any node are contiguous, so a node is a range of this array.
        self._order = np.array(
            sorted(stored, key=lambda row: self._paths[row].astype(">u4").tobytes()),
            int,
        )
        self._lengths = np.diff(offsets)[self._order]
        self._forks = np.array(
            [
                _common_prefix_length(self._paths[a], self._paths[b])
                for a, b in pairwise(self._order)
            ]
        )

    def links(
        self, probes: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each stored set's index with the probes for which ``100 * intersection >= percent * union``.

        Self-matches are excluded, and sets with no matches are skipped.
        """
        stack = (
            [(0, len(self._order), 0, probes, np.zeros(len(probes), np.int64))]
            if len(self._order)
            else []
        )
        while stack:
            first, end, parent_depth, probes, overlaps = stack.pop()
            set_ids = self._order[first:end]
            prefix_lengths = self._forks[first : end - 1]
            depth = (
                prefix_lengths.min() if len(prefix_lengths) else self._lengths[first]
            )
            path = self._paths[set_ids[0]][:depth]
            overlaps = overlaps + self._overlaps(probes, path[parent_depth:])

            # Upper bound: assume all remaining shingles on the shorter side match. Exact at a leaf, where none remain.
            remaining = self._lengths[first:end].max() - depth
            max_overlaps = (
                overlaps + np.minimum(remaining, self._remaining(probes, path))
                if remaining
                else overlaps
            )
            min_sizes = np.maximum(
                self._sizes[set_ids].min(), depth + max_overlaps - overlaps
            )
            is_candidate = 100 * max_overlaps >= percent * (
                self._sizes[probes] + min_sizes - max_overlaps
            )
            if not is_candidate.any():
                continue
            probes, overlaps = probes[is_candidate], overlaps[is_candidate]
            if len(prefix_lengths):
                boundaries = [
                    first,
                    *(first + 1 + np.flatnonzero(prefix_lengths == depth)).tolist(),
                    end,
                ]
                stack += [
                    (start, stop, depth, probes, overlaps)
                    for start, stop in pairwise(boundaries)
                ]
            elif (probes != set_ids[0]).any():
                yield int(set_ids[0]), probes[probes != set_ids[0]]

    def _overlaps(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray | int:
        """Count the shingles each probe shares with an edge, using a popcount over 64-bit words."""
        if not len(edge):
            return 0
        words = edge >> 6
        starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
        shared = self._bits[probes[:, None], words[starts]] & np.add.reduceat(
            _rank_bitmask(edge), starts
        )
        return np.bitwise_count(shared).sum(axis=1, dtype=np.int64)

    def _remaining(self, probes: np.ndarray, path: np.ndarray) -> np.ndarray:
        """Count the shingles of each probe that sort after the end of a path."""
        next_rank = path[-1] + 1 if len(path) else 0
        return self._ends[probes] - np.searchsorted(
            self._memberships, probes << 32 | next_rank
        )


def _rank_bitmask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks & 63).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
