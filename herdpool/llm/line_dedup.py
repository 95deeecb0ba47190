"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence. Uses only built-in functions.

Near duplicates are found with a segment-partition join (Li, Deng, Wang and Feng, 2011). Each line is indexed by
k + 1 disjoint segments, so k edits leave at least one intact. Every line probes the index, for lengths within k of
its own, with the few substrings that could match such a segment. Candidates are verified with
:func:`~herdpool.llm.edit_distance.within_edits`.

The join shuffles hashes, and text is fetched only for candidates. Lines under a hot key, such as those generated
from a template, are segmented again on the part where they differ. Verification runs in bounded-size tiles
distributed across tasks. A tile emits at most one row per line and never materializes pairs.

For long lines, the edit limit is a percentage of the length, with no absolute cap. Their candidates come from
:mod:`~herdpool.llm.long_lines` and match on many keys at once, so keys with mostly the same lines are merged into
candidate groups. Each line is compared with the first line of its group and, failing that, with the others in tiles
until a match is found. Runtime is quadratic only in the lines that share segments but have no near duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    bit_count,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    md5,
    octet_length,
    overlay,
    pmod,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from herdpool.functions.planning import disable_whole_stage_codegen, prevent_inlining
from herdpool.llm import long_lines
from herdpool.llm.edit_distance import (
    common_prefix_length,
    within_edit_limit,
    within_edits,
)
from herdpool.llm.expressions import indices, let
from herdpool.llm.prefilter import bitmap_prefilter
from herdpool.operators.columns import union_parts
from herdpool.operators.skew import lookup_join
from herdpool.storage.scratch import Workspace

MAX_EDITS = 2
# Long lines need a relative limit, since changing one word in a paragraph takes more than a few edits.
EDIT_PERCENT = 5
# Lines shorter than EXACT_CHARS, such as "Yes." or "}", repeat by chance, increasingly so in larger corpora. They are
# boilerplate only if they occur at least SHORT_REPEATS times and make up at least SHORT_SHARE of all lines.
EXACT_CHARS = 10
SHORT_REPEATS, SHORT_SHARE = 10, 1e-5
# Minimum length for near-duplicate matching. In shorter lines, a few edits change the meaning.
NEAR_CHARS = 32
TILE_LINES = 128

# Lengths with the same four leading bits share an index band. Each band spans at least 2**3 lengths.
_BAND_BITS, _LEAST_BAND_SHIFT = 4, 3
# Keys with more than _CROWDED_SLICES slices are split up to _REFINEMENTS times. Any remaining hot keys are tiled.
_CROWDED_SLICES, _REFINEMENTS = 4, 2
_SHORT_CORE_CHARS = 8
_MERGE_PASSES = 4
# Two lines with more keys than this may be compared more than once.
_MAX_TRACKED_KEYS = 16
# Placeholder for text removed from a line. A newline is safe because it cannot occur within a line.
_GAP = "\n"
# Up to this group size, verifying all pairs is cheaper than computing a prefilter.
_SMALL_GROUP_LINES = 16
# Counts of any characters give a lower bound on the edit distance. Frequent characters give the tightest bound.
_COUNTED_CHARS = " etaoinshrdlu0123456789"
# A line is identified by two 64-bit hashes, and a document by its id and the hash of its text.
_LINE_KEY_COLUMNS = ["hash", "check"]
_SKETCH_COLUMNS = ["place", "hash", "length", "counts"]


def deduplicate_lines(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the lines that :func:`repeated_lines` marks for removal from ``text``, keeping all rows and columns.

    The remaining lines keep their order and content. Null text stays null, and text may become empty.
    """
    return _apply_removals(_join_removed_lines(docs, options))


def deduplicate_lines_and_documents(docs: DataFrame, **options: int) -> DataFrame:
    """Apply :func:`deduplicate_lines` and drop rows in which every line, however short, is blank or a duplicate."""
    return _apply_removals(
        _join_removed_lines(docs, options).filter(
            _remove_lines(col("row.text"), "repeated").rlike(r"\S")
        )
    )


def line_dedup_report(docs: DataFrame, **options: int) -> DataFrame:
    """Return ``doc_id``, original ``n_lines``, ``n_removed``, ``removed_lines`` and deduplicated ``text`` per row."""
    text = col("row.text")
    return _join_removed_lines(docs, options).select(
        "row.doc_id",
        coalesce(regexp_count(text, lit("\n")) + 1, lit(0))
        .cast("bigint")
        .alias("n_lines"),
        size("removed").cast("bigint").alias("n_removed"),
        col("removed").alias("removed_lines"),
        _remove_lines(text, "removed").alias("text"),
    )


def repeated_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    exact_chars: int = EXACT_CHARS,
    near_chars: int = NEAR_CHARS,
    tile_lines: int = TILE_LINES,
    edit_percent: int = EDIT_PERCENT,
) -> DataFrame:
    """Return the ``repeated`` and ``removed`` line numbers of each ``document`` that has duplicate lines.

    Text is split on line feeds, and lines are compared with outer spaces trimmed. They are ordered by ``doc_id``
    (nulls first), then by position. A line of at least ``exact_chars`` characters is removed if it equals an earlier
    line, including one in the same document. A line within ``max_edits`` of an earlier line is removed if both have
    at least ``near_chars`` characters. If the longer line has 60 characters or more, edits up to ``edit_percent`` of
    its length are also allowed. No two such lines that remain are duplicates, and the first occurrence is always kept.

    A shorter, non-blank line that equals an earlier one is also ``repeated``, but is only ``removed`` if it occurs
    at least ``SHORT_REPEATS`` times and makes up at least ``SHORT_SHARE`` of all lines. Line numbers are zero-based.

    Null and empty texts are unaffected, and there is no limit on line length. A ``document`` is identified by
    ``doc_id`` and a hash of ``text``, so rows with the same id and text get the same result. Different texts with
    the same id are ordered by hash. Empty input returns an empty DataFrame.
    """
    if not 0 <= max_edits <= 4 or near_chars < max(exact_chars, 8 * (max_edits + 1)):
        raise ValueError(
            "Give at most 4 edits, and near_chars of at least exact_chars and of 8 for each segment."
        )
    if not 0 <= edit_percent <= long_lines.MAX_EDIT_PERCENT:
        raise ValueError(
            f"edit_percent must be from 0 to {long_lines.MAX_EDIT_PERCENT}"
        )
    texts = docs.select(_document_key().alias("document"), col("text").cast("string"))
    lines = _fingerprint_lines(
        texts.select(
            "document", posexplode(split("text", "\n")).alias("line_no", "line")
        )
    )
    with Workspace(docs.sparkSession) as workspace:
        is_short = col("length") < exact_chars
        eligible_lines = lines.filter(~is_short | col("line").rlike(r"\S"))
        aggregations = (
            F.min("place").alias("place"),
            count("*").alias("n"),
            first("line").alias("line"),
        )
        distinct_lines = workspace.keep(
            eligible_lines.groupBy(*_LINE_KEY_COLUMNS, "length").agg(*aggregations)
        )
        n_lines = distinct_lines.agg(F.sum("n")).first()[0] or 0
        first_occurrences = distinct_lines.filter(col("n") > 1).select(
            *_LINE_KEY_COLUMNS, "length", col("place").alias("first"), "n"
        )
        exact_duplicates = (
            lines.select("place", *_LINE_KEY_COLUMNS)
            .join(first_occurrences.hint("merge"), _LINE_KEY_COLUMNS)
            .filter(col("place") != col("first"))
        )
        is_coincidental = is_short & (
            col("n") < max(SHORT_REPEATS, SHORT_SHARE * n_lines)
        )

        lines = distinct_lines.filter(col("length") >= near_chars).drop("n")
        groups = _build_candidate_groups(
            long_lines.segment_join(lines, edit_percent, workspace), lines, workspace
        )
        first_line_matches = workspace.keep(
            _match_first_in_group(groups, lines, edit_percent, workspace)
        )

        # Include long templated lines, since this join resolves many of them without an all-pairs comparison.
        hot_key_lines = groups.filter(col("n") > _CROWDED_SLICES * tile_lines).join(
            first_line_matches, "place", "left_anti"
        )
        uses_fixed_limit = (
            long_lines.allowed_edits(col("length"), edit_percent) < max_edits
        )
        join_input = lines.filter(uses_fixed_limit).unionByName(
            bitmap_prefilter(lines.filter(~uses_fixed_limit), hot_key_lines, "hash")
        )
        join_input = workspace.keep(join_input)
        segment_matches = workspace.keep(
            _segment_join(join_input, max_edits, workspace)
        )
        candidates = workspace.keep(
            bitmap_prefilter(join_input, segment_matches, "hash")
        )
        known_duplicates = workspace.keep(
            first_line_matches.union(
                _find_near_duplicates(
                    segment_matches, candidates, max_edits, tile_lines, workspace
                )
            )
        )
        near_duplicates = known_duplicates.union(
            workspace.keep(
                _find_remaining_long_duplicates(
                    groups, lines, known_duplicates, edit_percent, tile_lines, workspace
                )
            )
        )
        return workspace.result(
            exact_duplicates.select("place", (~is_coincidental).alias("goes"))
            .union(near_duplicates.withColumn("goes", lit(True)))
            .groupBy("place.document")
            .agg(
                sort_array(collect_set("place.line_no")).alias("repeated"),
                sort_array(collect_set(when(col("goes"), col("place.line_no")))).alias(
                    "removed"
                ),
            )
        )


def _document_key() -> Column:
    """Build the document join key. It is a struct because structs match in joins even when a field is null."""
    return struct(
        col("doc_id").alias("doc_id"),
        xxhash64(col("text").cast("string")).alias("version"),
    )


def _fingerprint_lines(lines: DataFrame) -> DataFrame:
    line = trim("line")
    return lines.select(
        struct("document", "line_no").alias("place"),
        line.alias("line"),
        F.length(line).alias("length"),
        xxhash64(line).alias("hash"),
        xxhash64(lit(1), line).alias("check"),
    )


def _segment_join(lines: DataFrame, max_edits: int, workspace: Workspace) -> DataFrame:
    """Return each ``key`` shared by distinct lines, with each line's ``hash`` and whether it is ``indexed`` there."""
    probes = _build_probes(lines, max_edits, _LEAST_BAND_SHIFT, "hash")
    # Index one representative line per key so the join is many-to-one. The rest are found through their own probes.
    index = workspace.keep(
        probes.filter("indexed").groupBy("key").agg(F.min("hash").alias("other"))
    )
    both_sides = array(
        struct("hash", "indexed"),
        struct(col("other").alias("hash"), lit(True).alias("indexed")),
    )
    return (
        probes.join(index, "key")
        .filter(col("hash") != col("other"))
        .select("key", inline(both_sides))
        .groupBy("key", "hash")
        .agg(F.max("indexed").alias("indexed"))
    )


def _build_probes(
    lines: DataFrame, k: int, min_band_shift: int, *columns: str
) -> DataFrame:
    """Generate join keys for the substrings that could be an intact segment of a line within k edits.

    Some intact segment i has at most i edits before it and k - i after it, which bounds the offsets to probe,
    measured from the nearer end. The unshifted probes in a line's own band are its ``indexed`` segments.
    """
    length, band = col("length"), col("band")
    segment_size = floor(band / (k + 1)).cast("int")
    probes = []
    for segment in range(k + 1):
        max_shift = min(segment, k - segment)
        start = (
            segment_size * segment
            if segment == max_shift
            else length - segment_size * (k + 1 - segment)
        )
        for shift in range(-max_shift, max_shift + 1):
            key = xxhash64(
                band, lit(segment), substr("line", start + shift + 1, segment_size)
            )
            probes.append(
                struct(
                    key.alias("key"), (col("is_own") & lit(shift == 0)).alias("indexed")
                )
            )
    bands = (
        _length_band(length + delta, min_band_shift)
        for delta in (*range(-k, k, 1 << min_band_shift), k)
    )
    return (
        lines.withColumn("band", explode(array_distinct(array(*bands))))
        .withColumn("is_own", band == _length_band(length, min_band_shift))
        .select(*columns, inline(array(*probes)))
    )


def _length_band(length: Column, min_band_shift: int) -> Column:
    """Round a length down to the start of its index band. Each band spans at least ``2**min_band_shift`` lengths."""
    shift = greatest(F.length(F.bin(length)) - _BAND_BITS, lit(min_band_shift))
    return call_function("shiftleft", call_function("shiftright", length, shift), shift)


def _find_near_duplicates(
    segment_matches: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_lines: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``place`` of each candidate within k edits of an earlier one, splitting hot keys into finer keys."""
    is_hot_key = col("n") > _CROWDED_SLICES * tile_lines
    length = col("length")
    members, n_hot_rows = workspace.keep_counting(
        _join_group_sizes(segment_matches), is_hot_key
    )
    members = (
        members.join(candidates, "hash")
        .drop("check", "length")
        .withColumn("frame", lit(b""))
    )
    small_groups, duplicate_parts = [], []
    while n_hot_rows and len(small_groups) < _REFINEMENTS:
        small_groups.append(members.filter(~is_hot_key))
        cores = workspace.keep(
            _strip_common_affixes(workspace.keep(members.filter(is_hot_key)))
        )
        duplicate_parts.append(
            _find_short_core_duplicates(
                cores.filter(length <= _SHORT_CORE_CHARS + k), k
            )
        )
        probes = _build_probes(
            cores.filter(length > _SHORT_CORE_CHARS),
            k,
            0,
            "frame",
            "hash",
            "place",
            "line",
        )
        refined_probes = workspace.keep(
            probes.withColumn("key", xxhash64("frame", "key"))
        )
        members, n_hot_rows = workspace.keep_counting(
            _join_group_sizes(refined_probes), is_hot_key
        )
    return union_parts(
        [
            *duplicate_parts,
            _verify_candidates(union_parts([*small_groups, members]), k, tile_lines),
        ]
    )


def _build_candidate_groups(
    segment_matches: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge similar keys and return each line's sketch with its group ``key`` and group size ``n``."""
    for seed in range(_MERGE_PASSES):
        segment_matches = workspace.keep(_merge_similar_keys(segment_matches, seed))
    group_sizes = segment_matches.groupBy("key").agg(count("*").alias("n"))
    sketches = _add_char_counts(
        bitmap_prefilter(lines, segment_matches, "hash")
    ).select(*_SKETCH_COLUMNS)
    return workspace.keep(
        lookup_join(segment_matches, group_sizes.hint("merge"), ["key"], "inner").join(
            sketches.hint("merge"), "hash"
        )
    )


def _merge_similar_keys(segment_matches: DataFrame, seed: int) -> DataFrame:
    """Merge keys whose lines have the same minimum and maximum seeded hash, preserving all candidate pairs.

    As in MinHash, keys with more lines in common are likelier to merge. Keys that share only one line never merge.
    """
    seeded_hash = xxhash64("hash", lit(seed))
    key_mapping = segment_matches.groupBy("key").agg(
        xxhash64(F.min(seeded_hash), F.max(seeded_hash)).alias("name")
    )
    return (
        lookup_join(segment_matches, key_mapping.hint("merge"), ["key"], "inner")
        .select(col("name").alias("key"), "hash")
        .distinct()
    )


def _match_first_in_group(
    groups: DataFrame, lines: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return the ``place`` of each long line that is a near duplicate of the first line in one of its groups.

    This resolves most lines in a cluster of near duplicates.
    """
    first_lines = (
        groups.groupBy("key")
        .agg(F.min(struct(*_SKETCH_COLUMNS)).alias("first"))
        .select("key", "first.*")
    )
    pairs = workspace.keep(
        lookup_join(
            groups, _add_other_prefix(first_lines).hint("merge"), ["key"], "inner"
        )
        .filter((col("hash") != col("other_hash")) & _passes_sketch_filter(percent))
        .select("hash", "other_hash", _edit_limit(percent).alias("allowance"))
        .distinct()
    )
    later_lines = bitmap_prefilter(lines.select("hash", "place", "line"), pairs, "hash")
    earlier_lines = bitmap_prefilter(
        _add_other_prefix(lines.select("hash", "line")), pairs, "other_hash"
    )
    return (
        pairs.join(earlier_lines.hint("merge"), "other_hash")
        .join(later_lines.hint("merge"), "hash")
        .filter(within_edit_limit(col("line"), col("other_line"), col("allowance")))
        .select("place")
        .distinct()
    )


def _find_remaining_long_duplicates(
    groups: DataFrame,
    lines: DataFrame,
    known_duplicates: DataFrame,
    percent: int,
    tile_lines: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``place`` of each long line that is a near duplicate of an earlier line in its group.

    Omits ``known_duplicates`` and skips comparisons with each group's first line. Segments can match by chance,
    so a line's text is joined only to groups in which it passes the sketch filter against another line.
    """
    groups = groups.filter(col("n") > 2)
    is_unresolved = isnull("is_found")
    resolved = known_duplicates.distinct().withColumn("is_found", lit(True))
    flagged = workspace.keep(groups.join(resolved.hint("merge"), "place", "left"))
    last_unresolved = F.max(when(is_unresolved, col("place")))
    spans = flagged.groupBy("key").agg(
        F.min("place").alias("first"), last_unresolved.alias("last")
    )
    in_span = (col("place") > col("first")) & (col("place") <= col("last"))
    members = workspace.keep(
        lookup_join(flagged, spans.hint("merge"), ["key"], "inner")
        .filter(in_span)
        .drop("first", "last")
    )

    is_candidate_pair = (col("hash") != col("other_hash")) & _passes_sketch_filter(
        percent
    )
    candidates = workspace.keep(
        _tiled_semi_join(
            members, members, is_candidate_pair, tile_lines
        ).dropDuplicates(["key", "hash"])
    )
    texts = bitmap_prefilter(lines.select("hash", "line"), candidates, "hash")
    candidates = workspace.keep(
        _with_lesser_keys(candidates).join(texts.hint("merge"), "hash")
    )
    is_near_duplicate = when(
        _is_canonical_pair() & _passes_sketch_filter(percent),
        within_edit_limit(col("line"), col("other_line"), _edit_limit(percent)),
    )
    return (
        _tiled_semi_join(
            candidates.filter(is_unresolved), candidates, is_near_duplicate, tile_lines
        )
        .select("place")
        .distinct()
    )


def _with_lesser_keys(members: DataFrame) -> DataFrame:
    """Add ``lesser_keys``: the line's smallest keys below the current key, capped at ``_MAX_TRACKED_KEYS``."""
    keys_by_line = members.groupBy("hash").agg(
        F.slice(sort_array(collect_list("key")), 1, _MAX_TRACKED_KEYS).alias("keys")
    )
    lesser_keys = F.filter("keys", lambda key: key < col("key"))
    return (
        members.join(keys_by_line.hint("merge"), "hash")
        .withColumn("lesser_keys", lesser_keys)
        .drop("keys")
    )


def _is_canonical_pair() -> Column:
    """Check that the other line comes first and the pair is not already compared under a smaller tracked key."""
    return (col("other_place") < col("place")) & ~arrays_overlap(
        "lesser_keys", "other_lesser_keys"
    )


def _tiled_semi_join(
    left: DataFrame, right: DataFrame, condition: Column, tile_lines: int
) -> DataFrame:
    """Left semi join on ``key`` and ``condition`` without materializing pairs. The result may contain duplicates.

    Each key is split into a square grid distributed across tasks, with one tile per ``tile_lines`` of its ``n`` lines.
    """
    grid_size = ceil(sqrt(col("n") / tile_lines)).cast("int")
    bucket = pmod("hash", grid_size).cast("int")
    all_buckets = explode(indices(grid_size))
    left_keys = ["key", "row", "column"]
    right_keys = [f"other_{name}" for name in left_keys]
    # Partitions are small but CPU-heavy, so set their count explicitly to stop Spark from coalescing them by size.
    spark = left.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    tiled_left = (
        left.withColumn("row", bucket)
        .withColumn("column", all_buckets)
        .repartition(n_partitions, *left_keys)
    )
    right = (
        right.withColumn("column", bucket)
        .withColumn("row", all_buckets)
        .withColumnsRenamed(dict(zip(left_keys, right_keys)))
    )
    right = (
        _add_other_prefix(right).repartition(n_partitions, *right_keys).hint("merge")
    )
    same_tile = [
        col(left_key) == col(right_key)
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    return tiled_left.join(right, [*same_tile, condition], "left_semi").drop(
        "row", "column"
    )


def _add_other_prefix(lines: DataFrame) -> DataFrame:
    return lines.withColumnsRenamed(
        {name: f"other_{name}" for name in (*_SKETCH_COLUMNS, "line", "lesser_keys")}
    )


def _edit_limit(percent: int) -> Column:
    return long_lines.allowed_edits(greatest("length", "other_length"), percent)


def _passes_sketch_filter(percent: int) -> Column:
    """Check from the sketches whether a pair could be within the edit limit. An edit changes at most two counts."""
    count_diffs = (
        F.abs(get("counts", i) - get("other_counts", i))
        for i in range(len(_COUNTED_CHARS) + 1)
    )
    length_diff = F.abs(col("length") - col("other_length"))
    edit_limit = _edit_limit(percent)
    return (length_diff <= edit_limit) & disable_whole_stage_codegen(
        sum(count_diffs, length_diff) <= 2 * edit_limit
    )


def _add_char_counts(lines: DataFrame) -> DataFrame:
    """Add ``counts``: one count per character in ``_COUNTED_CHARS``, followed by the total of all other characters."""

    def append_remainder(counts: Column) -> Column:
        return array_append(
            counts, aggregate(counts, col("length"), lambda acc, n: acc - n)
        )

    def count_char(char: str) -> Column:
        source_col = "digits" if char.isdigit() else "line"
        return octet_length(source_col) - octet_length(replace(source_col, lit(char)))

    lines = lines.withColumn(
        "digits", prevent_inlining(regexp_replace("line", "[^0-9]+", ""))
    )
    return lines.withColumn(
        "counts", let(array(*map(count_char, _COUNTED_CHARS)), append_remainder)
    ).drop("digits")


def _join_group_sizes(members: DataFrame) -> DataFrame:
    group_sizes = members.groupBy("key").agg(
        count("*").alias("n"), bool_or("indexed").alias("is_used")
    )
    return lookup_join(
        members,
        group_sizes.filter("n > 1 AND is_used").drop("is_used"),
        ["key"],
        "inner",
    )


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Reduce each ``line`` to its core by stripping the prefix and suffix common to all lines of its key.

    This preserves their edit distances. ``frame`` is a hash of the stripped affixes, so keys from one template merge.
    It also includes the previous frame, so lines share a frame only if all text stripped so far is identical.
    """
    line = col("line")
    min_length = col("shortest")
    prefix_length = least(
        common_prefix_length(col("least"), col("greatest")), min_length
    )
    suffix_length = least(
        common_prefix_length(col("least_reversed"), col("greatest_reversed")),
        min_length - prefix_length,
    )
    group_bounds = members.groupBy("key").agg(
        F.min(F.length(line)).alias("shortest"),
        F.min(line).alias("least"),
        F.max(line).alias("greatest"),
        F.min(reverse(line)).alias("least_reversed"),
        F.max(reverse(line)).alias("greatest_reversed"),
    )
    with_affix_lengths = lookup_join(
        members,
        group_bounds.select(
            "key", prefix_length.alias("head"), suffix_length.alias("tail")
        ),
        ["key"],
        "inner",
    )
    start = col("head") + 1
    length = F.length(line) - col("head") - col("tail")
    affix_hash = unhex(
        md5(concat("frame", overlay(line, lit(_GAP), start, length).cast("binary")))
    )
    return with_affix_lengths.select(
        affix_hash.alias("frame"),
        "hash",
        "place",
        substr(line, start, length).alias("line"),
        length.alias("length"),
    ).distinct()


def _find_short_core_duplicates(cores: DataFrame, k: int) -> DataFrame:
    """Return the ``place`` of each short core within k edits of an earlier one with the same ``frame``.

    Cores such as page numbers are too short for segments to be selective. However, two strings are within k edits
    if and only if both match a pattern with k wildcards, each matching zero or one character. Every core after the
    first for a given pattern is therefore a near duplicate.
    """

    def add_wildcard(pattern: Column) -> Column:
        variant_ids = indices(2 * F.length(pattern) + 1)
        return transform(
            variant_ids,
            lambda i: overlay(pattern, lit(_GAP), shiftright(i, 1) + 1, i % 2),
        )

    patterns = array("line")
    for _ in range(k):
        patterns = array_distinct(flatten(transform(patterns, add_wildcard)))
    core_patterns = cores.select("frame", "place", explode(patterns).alias("pattern"))
    join_keys = ["pattern", "frame"]
    shared_patterns = (
        core_patterns.groupBy(*join_keys)
        .agg(F.min("place").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        lookup_join(core_patterns, shared_patterns, join_keys, "inner")
        .filter(col("place") != col("first"))
        .select("place")
        .distinct()
    )


def _verify_candidates(members: DataFrame, k: int, tile_lines: int) -> DataFrame:
    """Return the ``place`` of each line within k edits of an earlier line with the same key.

    Each key's lines are hash-partitioned into slices. A tile compares one probe slice with one index slice.
    """
    n_slices = ceil(col("n") / tile_lines)
    own_slice = pmod("hash", n_slices)
    other_slice = col("other")
    is_probe = col("is_probe")
    parities = when(
        col("n") > _SMALL_GROUP_LINES, _bigram_parities(col("line"))
    ).otherwise(0)
    entry = struct(
        "place", F.length("line").alias("length"), parities.alias("parities"), "line"
    )

    def is_earlier_match(probe: Column, indexed: Column) -> Column:
        return (
            (bit_count(probe["parities"].bitwiseXOR(indexed["parities"])) <= 4 * k)
            & (F.abs(probe["length"] - indexed["length"]) <= k)
            & (indexed["place"] < probe["place"])
            & within_edits(probe["line"], indexed["line"], k)
        )

    duplicates = F.filter(
        "probes",
        lambda probe: exists("index", lambda indexed: is_earlier_match(probe, indexed)),
    )
    return (
        members.withColumn("entry", entry)
        .withColumn("other", explode(indices(n_slices)))
        .withColumn("is_probe", explode(lit([True, False])))
        .filter(is_probe | col("indexed"))
        .groupBy(
            "key",
            when(is_probe, own_slice).otherwise(other_slice),
            when(is_probe, other_slice).otherwise(own_slice),
        )
        .agg(
            collect_list(when(is_probe, col("entry"))).alias("probes"),
            collect_list(when(~is_probe, col("entry"))).alias("index"),
        )
        .select(explode(duplicates["place"]).alias("place"))
    )


def _bigram_parities(line: Column) -> Column:
    """Compute a 64-bit signature in which each character bigram flips one bit. An edit changes at most four bits."""

    def hash_to_mask(left: Column, right: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(F.hash(left, right), lit(64))
        )

    def build_masks(chars: Column) -> Column:
        return transform(chars, lambda char, i: hash_to_mask(get(chars, i - 1), char))

    return aggregate(
        let(split(line, ""), build_masks),
        lit(0).cast("bigint"),
        lambda acc, mask: acc.bitwiseXOR(mask),
    )


def _join_removed_lines(docs: DataFrame, options: dict[str, int]) -> DataFrame:
    keyed_docs = docs.select(
        struct("*").alias("row"), _document_key().alias("document")
    )
    # Do not broadcast the removals: they grow with the corpus and need far more memory than their file size suggests.
    # They are still small relative to the texts, so use a shuffle hash join to avoid sorting the texts.
    joined = keyed_docs.join(
        repeated_lines(docs, **options).hint("shuffle_hash"), "document", "left"
    )
    return joined.withColumn("removed", coalesce("removed", array()))


def _apply_removals(df: DataFrame) -> DataFrame:
    updated_row = col("row").withField(
        "text", _remove_lines(col("row.text"), "removed")
    )
    return df.select(updated_row.alias("row")).select("row.*")


def _remove_lines(text: Column, line_numbers_col: str) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(indices(size(lines)), col(line_numbers_col))
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return when(
        size(line_numbers_col) > 0, let(split(text, "\n"), join_remaining)
    ).otherwise(text)
