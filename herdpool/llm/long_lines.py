"""Segment-partition join for lines whose edit limit is a percentage of their length.

The longer line of a pair sets the edit limit k and is indexed by k + 1 segments, half of them counted from each
end. Some segment j is intact and shifted by at most j positions in the other line. These offset ranges overlap for
inner segments, so the segments of a block share one index and a line needs about one probe per character.

The index is partitioned into cells, one per length band and segment block. Each cell receives only the piece of a
line's text that could match there. Probes are generated from that piece in the cell's task, so they are not
shuffled and nothing is broadcast. Only cells too large for one task fall back to a shuffle join on the key.

The index has one row per key, so each probe returns at most one row. Periodic text, such as a row of dashes or a
repeated word, would hit the same few keys at every offset, so it is probed only at the start of the repetition.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    contains,
    decode,
    encode,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    shiftright,
    substr,
    when,
    xxhash64,
)

from herdpool.functions.planning import typed_literal, prevent_inlining
from herdpool.operators.columns import union_parts
from herdpool.operators.skew import lookup_join
from herdpool.session import settings
from herdpool.storage.scratch import Workspace

LONG_LINE_CHARS = 60
# Up to this percentage, k + 1 segments of the sizes below fit into every long line.
MAX_EDIT_PERCENT = 5
# Maximum number of segments a task holds in memory.
TASK_SEGMENTS = 1_500_000
_SMALL_SEGMENT = 15
_LARGE_SEGMENT = 18
_LARGE_FROM = 180
# Blocks start at segments 0, 4, 8, 16 and so on. No string is long enough to use all of them.
_BLOCKS, _INNER = 32, 8
# Resolution of the narrowest length bands. Up to 2**4 adjacent bands can be merged.
_BANDS_PER_DOUBLING, _WIDEST = 48, 4
# Number of probes generated per run. This is also the longest repetition period that can be detected.
_RUN_LENGTH = 32
_PARTITION_BY_KEY = -1
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def allowed_edits(length: Column, percent: int) -> Column:
    """Return the maximum edit distance allowed between a line of this length and one of equal or shorter length."""
    return when(
        length >= LONG_LINE_CHARS, (length.cast("bigint") * percent / 100).cast("int")
    ).otherwise(0)


def segment_join(lines: DataFrame, percent: int, workspace: Workspace) -> DataFrame:
    """Return each ``key`` shared by distinct lines, with each line's ``hash``.

    Runs a separate pass from each end of the line, so each pass needs only half the disk space.
    """
    spark = lines.sparkSession
    task = col("task")
    parts = []
    lines = lines.filter(_max_match_length(col("length"), percent) >= LONG_LINE_CHARS)
    band_shift, cell_sizes = _compute_cell_sizes(lines, percent)
    task_by_cell = _assign_cells_to_tasks(
        cell_sizes, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    for from_end in (False, True):
        pieces = _split_into_pieces(lines, percent, from_end, band_shift, task_by_cell)
        partitioned = pieces.filter(task != _PARTITION_BY_KEY).repartitionById(
            max([0, *task_by_cell.values()]) + 1, task
        )
        hits = _join_within_partitions(
            _build_probes(partitioned, from_end),
            _build_segment_index(partitioned, percent, from_end, band_shift),
        )
        with settings(spark, _COPARTITIONED_JOIN_CONF):
            parts.append(
                workspace.keep(_merge_keys_within_partitions(_met(hits, percent)))
            )
        if _PARTITION_BY_KEY in task_by_cell.values():
            skewed_pieces = pieces.filter(task == _PARTITION_BY_KEY)
            index = (
                _build_segment_index(skewed_pieces, percent, from_end, band_shift)
                .drop("task")
                .hint("merge")
            )
            hits = lookup_join(
                _build_probes(skewed_pieces, from_end), index, ["key"], "inner"
            )
            parts.append(workspace.keep(_met(hits, percent).drop("task").distinct()))
    return union_parts(parts)


def _compute_cell_sizes(lines: DataFrame, percent: int) -> tuple[int, Counter]:
    """Return the band width (as a bit shift) and the segment count per cell. The number of cells is O(log(length)).

    Narrower bands give smaller cells, but each line must probe more of them. Choose the widest bands for which
    at least 90% of segments are in cells that fit in one task, falling back to the widest bands overall.
    """
    length, block = col("length"), col("block")
    last_segment = _last_segment(length, percent, False)
    segment_counts = (
        lines.groupBy("length")
        .count()
        .withColumn("block", _explode_blocks_up_to(last_segment))
        .groupBy(_band(length, 0), block)
        .agg(
            F.sum(
                col("count")
                * (
                    least(last_segment + 1, _first_segment(block + 1))
                    - _first_segment(block)
                )
            )
        )
        .collect()
    )
    sizes_by_shift = {band_shift: Counter() for band_shift in range(_WIDEST, -1, -1)}
    for band_shift, cell_sizes in sizes_by_shift.items():
        for band, block_id, n_segments in segment_counts:
            cell_sizes[(band >> band_shift) * _BLOCKS + block_id] += n_segments
        if (
            10
            * sum(
                n_segments
                for n_segments in cell_sizes.values()
                if n_segments > TASK_SEGMENTS
            )
            <= cell_sizes.total()
        ):
            return band_shift, cell_sizes
    return _WIDEST, sizes_by_shift[_WIDEST]


def _assign_cells_to_tasks(cell_sizes: Counter, n_tasks: int) -> dict[int, int]:
    """Assign cells to tasks, largest first, packing small cells together up to an even share of all segments."""
    target_load = min(TASK_SEGMENTS, cell_sizes.total() / n_tasks)
    task_by_cell, task_loads = {}, []
    for cell, n_segments in cell_sizes.most_common():
        if n_segments > TASK_SEGMENTS:
            task_by_cell[cell] = _PARTITION_BY_KEY
            continue
        if not task_loads or task_loads[-1] + n_segments > target_load:
            task_loads.append(0)
        task_loads[-1] += n_segments
        task_by_cell[cell] = len(task_loads) - 1
    return task_by_cell


def _split_into_pieces(
    lines: DataFrame,
    percent: int,
    from_end: bool,
    band_shift: int,
    task_by_cell: dict[int, int],
) -> DataFrame:
    """Extract, per cell, the ``text`` that could contain segments ``first`` to ``last`` of a match at least as long."""
    length, band, block = map(col, ["length", "band", "block"])
    max_length = _max_match_length(length, percent)
    size = _segment_size(band)
    max_segment = _last_segment(max_length, percent, from_end)
    first = _first_segment(block)
    last = least(max_segment, _first_segment(block + 1) - 1)
    start = first * (size - 1)
    end = last * (size + 1) + size
    cell_ids = range(min(task_by_cell, default=0), max(task_by_cell, default=0) + 1)
    task = get(
        typed_literal([task_by_cell.get(cell) for cell in cell_ids], "array<int>"),
        band * _BLOCKS + block - cell_ids.start,
    )
    return (
        lines.withColumn("line", prevent_inlining(_low_bytes(col("line"), length)))
        .withColumn(
            "band",
            explode(sequence(_band(length, band_shift), _band(max_length, band_shift))),
        )
        .withColumn("block", _explode_blocks_up_to(max_segment))
        .select(
            task.alias("task"),
            # Non-nullable columns need no null filters, so both sides of the join can reuse the same shuffle.
            *(coalesce(name, lit(0)).alias(name) for name in ("hash", "length")),
            band,
            first.alias("first"),
            last.alias("last"),
            _substring("line", start, end - start, from_end).alias("text"),
        )
    )


def _low_bytes(line: Column, length: Column) -> Column:
    """Encode each code point as its low byte, so substrings can be located without scanning preceding characters.

    Equal substrings stay equal. The few collisions this introduces are filtered out during verification.
    """
    low_byte_chars = regexp_replace(
        decode(encode(line, "UTF-32"), "ISO-8859-1"), "(?s)...(.)", "$1"
    )
    latin1_line = when(line.rlike(r"\A[\x00-\xFF]*+\z"), line).otherwise(low_byte_chars)
    return when(octet_length(line) == length, line.cast("binary")).otherwise(
        encode(latin1_line, "ISO-8859-1")
    )


def _substring(text: str, start: Column, size: Column, from_end: bool) -> Column:
    return substr(text, -size - start if from_end else start + 1, size)


def _build_segment_index(
    pieces: DataFrame, percent: int, from_end: bool, band_shift: int
) -> DataFrame:
    """Index one representative line (``other``) per segment ``key``. The rest are found through their own probes.

    ``lowest`` and ``highest`` bound the segment's start offset in a near duplicate.
    """
    length, band, first, segment, size = map(
        col, ["length", "band", "first", "segment", "size"]
    )
    last = least("last", _last_segment(length, percent, from_end))
    indexed_segments = when(
        (band == _band(length, band_shift)) & (first <= last), sequence(first, last)
    )
    return (
        _explode_segments(pieces, indexed_segments, from_end)
        .groupBy("task", _segment_key(segment * size, from_end))
        .agg(
            F.min("hash").alias("other"),
            F.min(length).alias("shortest"),
            F.max(length).alias("longest"),
            F.min(segment * (size - 1)).alias("lowest"),
            F.max(segment * (size + 1)).alias("highest"),
        )
    )


def _build_probes(pieces: DataFrame, from_end: bool) -> DataFrame:
    """Return the ``key`` and ``offset`` of each substring that could be an intact segment of a near duplicate.

    A run is skipped if its text also starts within the previous run, whose probes are then flagged as ``recurring``.
    """
    first, segment, size, run = map(col, ["first", "segment", "size", "run"])
    is_outer = first < _INNER
    max_offset = col("origin") + octet_length("text") - size
    start = segment * (size - 1)
    end = least(when(is_outer, segment * (size + 1)), max_offset)

    def is_repeated_run(run_start: Column) -> Column:
        pos = run_start - col("origin")
        n_bytes = least(end - run_start, lit(_RUN_LENGTH - 1)) + size
        in_previous_run = contains(
            _substring("text", pos - _RUN_LENGTH, n_bytes + _RUN_LENGTH - 1, from_end),
            _substring("text", pos, n_bytes, from_end),
        )
        return (start < run_start) & (run_start <= end) & in_previous_run

    return (
        _explode_segments(
            pieces,
            sequence(first, greatest(when(is_outer, col("last")), first)),
            from_end,
        )
        .withColumn(
            "run", explode(when(start <= end, sequence(start, end, lit(_RUN_LENGTH))))
        )
        .withColumn("recurring", is_repeated_run(run + _RUN_LENGTH))
        .withColumn(
            "offset",
            explode(
                when(
                    ~is_repeated_run(run),
                    sequence(run, least(end, run + _RUN_LENGTH - 1)),
                )
            ),
        )
        .select(
            "task",
            _segment_key(col("offset"), from_end),
            "hash",
            "length",
            "offset",
            "recurring",
        )
    )


def _explode_segments(
    pieces: DataFrame, segment_ids: Column, from_end: bool
) -> DataFrame:
    """Explode each piece into one row per ``segment``, adding the columns shared by all of that segment's keys."""
    key_prefix = xxhash64(lit(from_end), "band", "first", least("segment", lit(_INNER)))
    return (
        pieces.withColumn("size", _segment_size(col("band")))
        .withColumn("origin", col("first") * (col("size") - 1))
        .withColumn("segment", explode(segment_ids))
        .withColumn("label", key_prefix)
    )


def _segment_key(offset: Column, from_end: bool) -> Column:
    return xxhash64(
        "label", _substring("text", offset - col("origin"), col("size"), from_end)
    ).alias("key")


def _join_within_partitions(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join each probe to the index row for its key.

    Joins are fastest when the join keys fit in eight bytes, so join on the task and the key's upper 32 bits, then
    compare the full key.
    """
    high_bits = shiftright("key", 32).cast("int")
    index = (
        index.withColumn("half", high_bits)
        .withColumnRenamed("key", "other_key")
        .hint("shuffle_hash")
    )
    hits = probes.withColumn("half", high_bits).join(index, ["task", "half"])
    return hits.filter(col("key").bitwiseXOR(col("other_key")) == 0)


def _met(hits: DataFrame, percent: int) -> DataFrame:
    length, offset = col("length"), col("offset")
    length_in_range = (length <= col("longest")) & (
        _max_match_length(length, percent) >= col("shortest")
    )
    offset_in_range = (offset <= col("highest")) & (
        col("recurring") | (offset >= col("lowest"))
    )
    hits = hits.filter(
        (col("hash") != col("other")) & length_in_range & offset_in_range
    )
    return hits.select("task", "key", explode(array("hash", "other")).alias("hash"))


def _merge_keys_within_partitions(segment_matches: DataFrame) -> DataFrame:
    """Merge keys with the same minimum and maximum line hash before the shuffle, preserving all candidate pairs.

    Near duplicates match on almost every segment. Each key's rows are already colocated, so the window adds no shuffle.
    """
    key_window = Window.partitionBy("key", "task")
    merged_key = xxhash64(
        F.min("hash").over(key_window), F.max("hash").over(key_window)
    )
    return segment_matches.distinct().select(merged_key.alias("key"), "hash").distinct()


def _max_match_length(length: Column, percent: int) -> Column:
    return (length.cast("bigint") * 100 / (100 - percent)).cast("int")


def _band(length: Column, band_shift: int) -> Column:
    """Return the length band. Band 0 starts at ``_LARGE_FROM``, so all lines in a band use the same segment size."""
    return shiftright(
        floor(log2(length / _LARGE_FROM) * _BANDS_PER_DOUBLING).cast("int"), band_shift
    )


def _segment_size(band: Column) -> Column:
    return when(band >= 0, _LARGE_SEGMENT).otherwise(_SMALL_SEGMENT)


def _last_segment(length: Column, percent: int, from_end: bool) -> Column:
    return shiftright(allowed_edits(length, percent) - int(from_end), 1)


def _first_segment(block: Column) -> Column:
    return when(block > 0, call_function("shiftleft", lit(2), block)).otherwise(0)


def _explode_blocks_up_to(segment: Column) -> Column:
    return explode(sequence(lit(0), F.length(F.bin(greatest(segment, lit(3)))) - 2))
