"""Banded bit-parallel edit distance (Hyyrö, 2003) as a Spark SQL expression.

For a threshold of k edits, only the 2k + 1 diagonals around the main diagonal of the DP matrix matter. Each column of
that band is encoded as two bit vectors: ``plus`` and ``minus`` mark the cells with a vertical delta of +1 or -1. Each
character of the second string advances the band one step along the diagonal using a few bitwise operations.

A threshold that grows with string length does not fit in a machine word. That case uses the diagonal transition
algorithm (Ukkonen, 1985), which extends each diagonal as far as the strings match, one edit at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from herdpool.llm.expressions import let

# The band plus the carry bit from its addition must fit in a 64-bit integer.
MAX_EDITS = 30

# F.aggregate cannot exit early, so process characters in chunks and skip the rest once the threshold is exceeded.
# Indexing a character scans from the start of the string, so small chunks are sliced from larger ones.
_RUN_LENGTHS = (65536, 512, 8)
# Approximate segment length for splitting long strings, and the matching anchor length required at each split.
_PIECE_CHARS, _ANCHOR_CHARS = 64, 10
# Up to this threshold, the diagonal search costs no more than computing the segment-based upper bound.
_LARGE_EDIT_THRESHOLD = 64


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")

    def suffix_distance(prefix_len: Column) -> Column:
        return let(
            substr(left, prefix_len + 1),
            lambda source: let(
                substr(right, prefix_len + 1),
                lambda target: _banded_edit_distance(source, target, max_edits),
            ),
        )

    return let(common_prefix_length(left, right), suffix_distance) <= max_edits


def within_edit_limit(left: Column, right: Column, max_edits: Column) -> Column:
    """Like :func:`within_edits`, but with a per-row threshold of any size.

    Runtime is quadratic in the number of edits, up to the threshold, so large thresholds check two bounds first. A
    segment-based upper bound accepts most similar pairs, and a prefix-based lower bound rejects unrelated ones.
    """

    def search_diagonals(char_width: Column) -> Column:
        def encode(text: Column) -> Column:
            return when(char_width == 1, text.cast("binary")).otherwise(
                F.encode(text, "UTF-32")
            )

        def compare(source: Column, target: Column) -> Column:
            length_diff = (
                (octet_length(target) - octet_length(source)) / char_width
            ).cast("int")
            return let(
                max_edits,
                lambda k: let(
                    length_diff,
                    lambda end_diag: _reaches_end(
                        source, target, char_width, k, end_diag
                    ),
                ),
            )

        return let(
            encode(left),
            lambda source: let(encode(right), lambda target: compare(source, target)),
        )

    is_ascii = (length(left) == octet_length(left)) & (
        length(right) == octet_length(right)
    )
    early_accept = (max_edits > _LARGE_EDIT_THRESHOLD) & (
        edit_distance_upper_bound(left, right, max_edits) <= max_edits
    )
    early_reject = (max_edits > _LARGE_EDIT_THRESHOLD) & _prefix_exceeds_edits(
        left, right, max_edits
    )
    return early_accept | (
        ~early_reject & let(when(is_ascii, 1).otherwise(4), search_diagonals)
    )


def edit_distance_upper_bound(left: Column, right: Column, max_edits: Column) -> Column:
    """Return the cost of a possibly suboptimal alignment of two strings, capped at ``max_edits + 1``."""

    def make_state(row: Column, column: Column, edits: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"), edits.alias("edits"))

    def align_segment(acc: Column, row: Column, column: Column) -> Column:
        remaining_edits = max_edits - acc["edits"]

        def distance(pair: Column) -> Column:
            banded = call_function("levenshtein", pair[0], pair[1], remaining_edits)
            return when(pair[0] == pair[1], 0).otherwise(
                pmod(banded, remaining_edits + 2)
            )

        left_segment = substr(left, acc["row"] + 1, row - acc["row"])
        right_segment = substr(right, acc["column"] + 1, column - acc["column"])
        return make_state(
            row,
            column,
            acc["edits"] + let(array(left_segment, right_segment), distance),
        )

    def step(acc: Column, row: Column) -> Column:
        segment_len = row - acc["row"]
        start = acc["column"] + shiftright(segment_len, 1)
        window = substr(right, start + 1, segment_len + _ANCHOR_CHARS)
        anchor = substr(left, row + 1, lit(_ANCHOR_CHARS))

        def split_at_anchor(pos: Column) -> Column:
            return when(pos > 0, align_segment(acc, row, start + pos - 1)).otherwise(
                acc
            )

        return when(acc["edits"] > max_edits, acc).otherwise(
            let(instr(window, anchor), split_at_anchor)
        )

    def finish(acc: Column) -> Column:
        final_state = align_segment(acc, length(left), length(right))
        return when(acc["edits"] > max_edits, acc).otherwise(final_state)["edits"]

    split_points = sequence(lit(0), length(left), lit(_PIECE_CHARS))
    return aggregate(split_points, make_state(lit(0), lit(0), lit(0)), step, finish)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the common prefix length in code points by binary search. Equal strings return at least their length."""

    def extend(n: Column, power: Column) -> Column:
        step = call_function("shiftleft", lit(1), power)
        return when(
            substr(left, n + 1, step) == substr(right, n + 1, step), n + step
        ).otherwise(n)

    return aggregate(
        sequence(log2(octet_length(left) + 1).cast("int"), lit(0)), lit(0), extend
    )


def _prefix_exceeds_edits(left: Column, right: Column, k: Column) -> Column:
    """Check if the 2k characters from the first mismatch need over k edits. Trimming both equally never adds edits."""

    def exceeds_threshold(prefix_len: Column) -> Column:
        n_trimmed = greatest(least(length(left), length(right)) - 2 * k, prefix_len)
        heads = (
            substr(text, prefix_len + 1, length(text) - n_trimmed)
            for text in (left, right)
        )
        return call_function("levenshtein", *heads, k) < 0

    return let(common_prefix_length(left, right), exceeds_threshold)


def _reaches_end(
    source: Column, target: Column, char_width: Column, k: Column, end_diag: Column
) -> Column:
    """Return whether k edits reach the final cell, on diagonal ``end_diag``. Characters are ``char_width`` bytes wide.

    The frontier holds the furthest byte position in ``source`` reached on each diagonal at the current edit count. It
    only covers diagonals that can still reach ``end_diag``, and becomes null once the final cell is reached.
    """
    end = octet_length(source) + 1

    def extend_diagonal(row: Column, shift: Column) -> Column:
        def matches_at(pos: Column, n_bytes: Column) -> Column:
            return substr(source, pos, n_bytes) == substr(target, pos + shift, n_bytes)

        def extend(pos: Column, power: Column) -> Column:
            step = call_function("shiftleft", char_width, power)
            return when(matches_at(pos, step), pos + step).otherwise(pos)

        # Most diagonals only match by chance, for a character or two. Use binary search for longer matches.
        max_power = when(
            matches_at(row, 16 * char_width), log2(end).cast("int")
        ).otherwise(3)
        furthest = least(aggregate(sequence(max_power, lit(0)), row, extend), end)
        for n in (3, 2, 1):
            furthest = when(matches_at(row, (n + 1) * char_width), furthest).otherwise(
                row + n * char_width
            )
        return when(matches_at(row, char_width), furthest).otherwise(row)

    def advance_frontier(frontier: Column, edits: Column) -> Column:
        def start_position(i: Column) -> Column:
            return greatest(
                get(frontier, i - 1),
                greatest(get(frontier, i), get(frontier, i + 1)) + char_width,
            )

        low = greatest(-edits, end_diag - k + edits)
        high = least(edits, end_diag + k - edits)
        prev_low = greatest(1 - edits, end_diag - k + edits - 1)
        starts = transform(sequence(low - prev_low, high - prev_low), start_position)
        is_done = frontier.isNull() | (get(frontier, end_diag - prev_low) >= end)
        return when(is_done, None).otherwise(
            zip_with(
                starts,
                sequence(low * char_width, high * char_width, char_width),
                extend_diagonal,
            )
        )

    final_frontier = aggregate(
        sequence(lit(0), k), array(1 - char_width), advance_frontier
    )
    return when(
        F.abs(end_diag) <= k, coalesce(get(final_frontier, 0), end) >= end
    ).otherwise(False)


def _banded_edit_distance(source: Column, target: Column, k: int) -> Column:
    """Return the edit distance if it is at most k, otherwise an arbitrary value greater than k."""
    band_width = 2 * k + 1
    band_mask = lit((1 << band_width) - 1).cast("bigint")

    def make_state(
        plus: Column, minus: Column, distance: Column, end_bit: Column
    ) -> Column:
        return struct(
            plus.alias("plus"),
            minus.alias("minus"),
            distance.alias("distance"),
            end_bit.alias("goal"),
        )

    def step(acc: Column, matches: Column) -> Column:
        plus = acc["plus"]
        minus = acc["minus"]
        end_bit = acc["goal"]

        def advance(diag_zero: Column) -> Column:
            horiz_plus = minus.bitwiseOR(
                band_mask.bitwiseXOR(diag_zero.bitwiseOR(plus))
            )
            horiz_minus = diag_zero.bitwiseAND(plus)
            shifted = shiftright(diag_zero, 1)
            distance = acc["distance"] + (diag_zero.bitwiseAND(end_bit) == 0).cast(
                "int"
            )
            new_plus = horiz_minus.bitwiseOR(
                band_mask.bitwiseXOR(shifted.bitwiseOR(horiz_plus))
            )
            return make_state(
                new_plus, shifted.bitwiseAND(horiz_plus), distance, end_bit
            )

        # Find cells equal to their upper-left neighbour. The carry propagates a match down a run of +1 deltas.
        carried = (matches.bitwiseAND(plus) + plus).bitwiseXOR(plus)
        return let(
            carried.bitwiseOR(matches).bitwiseOR(minus).bitwiseAND(band_mask), advance
        )

    def scan(state: Column, chunk: Column, chunk_sizes: Sequence[int]) -> Column:
        """Advance the band over the chunk's ``columns``. Its ``rows`` start ``lead`` characters earlier."""
        if not chunk_sizes:
            return aggregate(_match_bitmasks(chunk, k), state, step)
        size, *smaller_sizes = chunk_sizes

        def scan_subchunk(acc: Column, start: Column) -> Column:
            top_row = greatest(start + chunk["lead"] - k, lit(0))
            sub_rows = substr(chunk["rows"], top_row + 1, lit(size + 2 * k))
            subchunk = _make_part(
                sub_rows,
                substr(chunk["columns"], start + 1, lit(size)),
                start + chunk["lead"] - top_row,
            )
            return when(acc["distance"] > k, acc).otherwise(
                let(subchunk, lambda subchunk: scan(acc, subchunk, smaller_sizes))
            )

        return aggregate(
            sequence(lit(0), length(chunk["columns"]), lit(size)), state, scan_subchunk
        )

    def init_state(length_diff: Column) -> Column:
        # Track the distance along the diagonal that ends in the final cell, where it never decreases.
        upper_mask = lit((1 << k) - 1).cast("bigint")
        end_bit = call_function("shiftleft", lit(1).cast("bigint"), length_diff + k)
        return make_state(
            band_mask.bitwiseXOR(upper_mask), upper_mask, F.abs(length_diff), end_bit
        )

    initial = let(length(source) - length(target), init_state)
    return scan(initial, _make_part(source, target, lit(0)), _RUN_LENGTHS)["distance"]


def _make_part(rows: Column, columns: Column, lead: Column) -> Column:
    return struct(rows.alias("rows"), columns.alias("columns"), lead.alias("lead"))


def _match_bitmasks(chunk: Column, k: int) -> Column:
    """Return a bitmask per DP column, marking the rows in its band whose character matches."""

    def build_mask(row_chars: Column, char: Column, index: Column) -> Column:
        top_row = index + chunk["lead"] - k
        matches = (
            when(get(row_chars, top_row + row) == char, 1 << row).otherwise(0)
            for row in range(2 * k + 1)
        )
        return sum(matches, lit(0).cast("bigint"))

    column_chars = array_remove(split(chunk["columns"], ""), "")
    return let(
        split(chunk["rows"], ""),
        lambda row_chars: transform(
            column_chars, lambda char, i: build_mask(row_chars, char, i)
        ),
    )
