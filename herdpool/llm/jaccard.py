"""Exact Jaccard self-join on word shingles, with near-duplicate clustering by connected components.

1. Identical texts are deduplicated into a single node, so exact duplicates add no further cost.
2. A prefix filter assigns potentially matching sets to a shared candidate group. Its keys are pairs of shingles that
   are adjacent in hash order. In a large corpus most single shingles recur by chance, but such pairs rarely do. A
   group is skipped if all its members are already compared in an earlier group.
3. Each group is self-joined using a :mod:`~herdpool.llm.set_trie` and emits a spanning forest instead of all pairs.
   Large groups are first joined within each slice. Members of different slices are then compared only if one is still
   outside the group's largest component, and one has few unique shingles. This keeps the work linear for huge
   near-duplicate clusters, templated documents, and dissimilar documents that share a passage.
4. The connected components of the forests are the final clusters.

Shingles are compared by 64-bit hashes and texts by their SHA-256 digests.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from herdpool.llm.expressions import indices, text_or_empty
from herdpool.llm.prefilter import bitmap_prefilter
from herdpool.llm.ragged import split_batches_by_size, lengths_to_offsets
from herdpool.llm.set_trie import SetTrie
from herdpool.llm.shingles import hash_ngrams, shingle_sets
from herdpool.operators.components import connected_components, relabel
from herdpool.operators.skew import lookup_join
from herdpool.storage.scratch import Workspace

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SLICE_SHINGLES = 400_000

# Each set counts as at least this many shingles, which also bounds the number of sets per slice.
_MIN_WEIGHT = 400
# Extend each prefix by this percentage of the set size, so that its most frequent keys can be dropped.
_SLACK_PERCENT = 6
# Bit flags for ``kind``. Members that share a flag need no comparison: settled members are already in one component,
# loose members have too many unique shingles to match each other, and guests are compared in an earlier group.
_SETTLED, _LOOSE, _GUEST = 1, 2, 4


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two rows match if the :func:`~herdpool.llm.shingles.shingle_sets` of their full ``text`` satisfy
    ``100 * intersection >= percent * union``, so the threshold is inclusive. There are no false negatives at any size.

    A null, empty or blank text has no shingles and forms a singleton component. Duplicate rows are preserved, and
    sharing an id does not make rows match. Rows with a null id match as usual, but ``component_id`` is null only if
    the component has no other id. Empty input produces empty output.
    """
    components = _find_text_components(docs, shingle_words, percent, slice_shingles)
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    labeled_docs = docs.select("doc_id", _text_digest().alias("digest")).join(
        components, "digest"
    )
    return labeled_docs.select(
        "doc_id",
        col("size").cast("bigint").alias("n_shingles"),
        component_id.alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each component from :func:`find_similarity_components`.

    Rows with the same id and text are deduplicated. Rows without words match nothing and are kept.
    """
    components = _find_text_components(docs, shingle_words, percent, slice_shingles)
    join_key = struct(col("doc_id").alias("doc_id"), _text_digest().alias("digest"))
    blank_keys = docs.filter(~text_or_empty().rlike(r"[^\x20\x09-\x0D]")).select(
        join_key.alias("first")
    )
    # A struct key matches even with null fields. Duplicates are reduced before the shuffle, which the join reuses.
    deduped_docs = docs.select(
        join_key.alias("first"), struct("*").alias("row")
    ).dropDuplicates(["first"])
    canonical_keys = components.filter(col("digest") == col("first.digest")).select(
        "first"
    )
    return deduped_docs.join(
        canonical_keys.union(blank_keys), "first", "left_semi"
    ).select("row.*")


def link_counts(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches.

    Matches are defined as in :func:`find_similarity_components` and counted per tile, so pairs are never materialized
    and exact duplicates add no cost. However, every pair of slices in a group must be compared, so unlike finding
    components, the work is quadratic in the size of a near-duplicate cluster.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        n_copies = tile["n_copies"].to_numpy()
        is_stored = tile["stored"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        # Two sets may share several groups. Count their match only in the first.
        earlier_groups = [set(groups) for groups in tile["earlier_groups"].to_pylist()]
        for row, matches in _find_links_in_tile(tile, shingle_words, percent):
            new_matches = matches[
                [
                    earlier_groups[row].isdisjoint(earlier_groups[other])
                    for other in matches.tolist()
                ]
            ]
            n_links[row] += n_copies[new_matches].sum()
            n_links[new_matches[~is_stored[new_matches]]] += n_copies[row]
        return pa.table({"node": tile["node"], "n_links": n_links})

    with Workspace(docs.sparkSession) as workspace:
        texts, members, candidates = _group_texts(
            docs, shingle_words, percent, workspace
        )
        preceding_window = (
            Window.partitionBy("node")
            .orderBy("group")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        members = members.withColumn(
            "earlier_groups", collect_list("group").over(preceding_window)
        )
        sliced = workspace.keep(
            _assign_slices(members, ["group", "kind"], slice_shingles)
        )
        tiles = (
            _replicate_to_tiles(sliced)
            .join(candidates, "node")
            .groupBy("group", "tile")
        )
        node_counts = (
            tiles.applyInArrow(count_links, "node bigint, n_links bigint")
            .groupBy("node")
            .sum("n_links")
        )
        total = when(
            col("size") > 0, col("n_copies") - 1 + zeroifnull("sum(n_links)")
        ).otherwise(0)
        text_counts = workspace.result(
            texts.join(node_counts, "node", "left").select(
                "digest", total.alias("n_links")
            )
        )
    return (
        docs.select("doc_id", _text_digest().alias("digest"))
        .join(text_counts, "digest")
        .drop("digest")
    )


def _text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def _find_text_components(
    docs: DataFrame, shingle_words: int, percent: int, slice_shingles: int
) -> DataFrame:
    """Return each distinct text's ``digest``, set ``size`` and ``first``, its component's canonical id and digest."""
    with Workspace(docs.sparkSession) as workspace:
        texts, members, candidates = _group_texts(
            docs, shingle_words, percent, workspace
        )
        join_tiles = partial(
            _find_spanning_edges,
            candidates=candidates,
            shingle_words=shingle_words,
            percent=percent,
        )
        sliced = _assign_slices(members, ["group"], slice_shingles).filter("meet")
        sliced, n_split = workspace.keep_counting(sliced, col("n_slices") > 1)
        intra_slice_tiles = sliced.withColumns(
            {"tile": col("slice"), "probes": lit(True), "stored": col("kind") != _GUEST}
        )
        labels = connected_components(join_tiles(intra_slice_tiles))
        if n_split:
            eligible = _prune_candidates(
                sliced.filter(col("n_slices") > 1), candidates, shingle_words, percent
            )
            sliced_by_kind = workspace.keep(
                _assign_slices(
                    _flag_largest_component(eligible, labels, workspace),
                    ["group", "kind"],
                    slice_shingles,
                )
            )
            labels = connected_components(
                labels.union(join_tiles(_replicate_to_tiles(sliced_by_kind)))
            )

        nodes = texts.select("doc_id", "digest", "size", col("node").alias("component"))
        nodes = workspace.keep(relabel(nodes, "component", labels))
        canonical_key = min_by(
            struct("doc_id", "digest"), struct(isnull("doc_id"), "doc_id", "digest")
        )
        canonical_keys = nodes.groupBy("component").agg(canonical_key.alias("first"))
        return workspace.result(
            lookup_join(nodes, canonical_keys, ["component"]).select(
                "digest", "size", "first"
            )
        )


def _group_texts(
    docs: DataFrame, shingle_words: int, percent: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct texts as nodes, the candidate group members, and the texts of at least those members."""
    if shingle_words < 1 or not 50 < percent <= 100:
        raise ValueError(
            "Give at least one word for each shingle, and a percent above 50 and up to 100."
        )
    prefixed = (
        docs.groupBy(text_or_empty().alias("text"))
        .agg(
            F.min("doc_id").cast("bigint").alias("doc_id"), count("*").alias("n_copies")
        )
        .mapInArrow(
            partial(_add_prefixes, shingle_words=shingle_words, percent=percent),
            "text string, doc_id bigint, n_copies bigint, size int, prefix array<bigint>",
        )
    )
    texts = workspace.keep(
        prefixed.withColumns(
            {"digest": _text_digest(), "node": monotonically_increasing_id()}
        )
    )
    members = workspace.keep(
        _flag_largest_group_overlap(
            _build_candidate_groups(texts, percent, workspace), workspace
        )
    )
    return (
        texts,
        members,
        workspace.keep(
            bitmap_prefilter(texts.select("node", "n_copies", "text"), members, "node")
        ),
    )


def _slack_percent(percent: int) -> int:
    """Return the prefix slack, kept below the percentage of keys that a set is guaranteed to share with a match."""
    return min(_SLACK_PERCENT, percent - 50)


def _add_prefixes(
    batches: Iterator[pa.RecordBatch], shingle_words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Append each set's size and smallest keys. Each of its n shingles forms a key with the next, or an end sentinel.

    A shingle missing from the other set invalidates two keys, and an extra one invalidates one. A match therefore loses
    at most ``2 * (1 - threshold) * n`` keys, and a prefix that is s keys longer contains the s smallest shared keys.
    """
    for batch in split_batches_by_size(batches, "text"):
        sets = shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in sets])
        keys = hash_ngrams(
            np.insert(np.concatenate(sets), np.cumsum(sizes), 0), 2
        ).view(np.int64)
        lengths = np.minimum(
            sizes,
            sizes * 2 * (100 - percent) // 100
            + 1
            + sizes * _slack_percent(percent) // 100,
        )
        spans = zip(
            lengths_to_offsets(sizes + 1).tolist(), sizes.tolist(), lengths.tolist()
        )
        prefixes = np.concatenate(
            [
                np.sort(keys[start : start + size])[:length]
                for start, size, length in spans
            ]
        )
        yield batch.append_column("size", pa.array(sizes, pa.int32())).append_column(
            "prefix", pa.ListArray.from_arrays(lengths_to_offsets(lengths), prefixes)
        )


def _build_candidate_groups(
    texts: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return the ``node`` and ``size`` of each ``group`` member. Any two matching sets share at least one group.

    A key's group id is the smallest node containing it, so the many keys of near duplicates map to few groups.
    Matching prefixes share more keys than the smaller set's slack. Each set can therefore drop that many of its most
    frequent keys, which prevents a shared passage from grouping dissimilar documents together.
    """
    keys = texts.select("node", "size", explode("prefix").alias("key"))
    shared_keys = workspace.keep(
        keys.groupBy("key")
        .agg(count("*").alias("n"), F.min("node").alias("group"))
        .filter("n > 1")
    )
    min_match_size = expr(f"(bigint(size) * {percent} + 99) div 100")
    n_slack_keys = floor(min_match_size * _slack_percent(percent) / 100).cast("int")
    rarest_keys = F.slice("keys", 1, greatest(F.size("keys") - n_slack_keys, lit(0)))
    return (
        keys.join(shared_keys, "key")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("n", "key", "group"))).alias("keys"))
        .select(
            "node", "size", explode(array_distinct(rarest_keys["group"])).alias("group")
        )
    )


def _assign_slices(
    members: DataFrame, keys: list[str], slice_shingles: int
) -> DataFrame:
    """Hash-partition each ``keys`` group. Adds ``n_slices``, ``slice`` and ``meet`` (true if any pair needs comparing)."""
    n_slices = least(
        ceil(F.sum(greatest("size", lit(_MIN_WEIGHT))) / slice_shingles), count("*")
    )
    needs_comparison = (count("*") > 1) & (bit_and("kind") == 0)
    counts = members.groupBy(*keys).agg(
        n_slices.alias("n_slices"), needs_comparison.alias("meet")
    )
    slice_id = pmod(xxhash64("node", "group"), "n_slices").cast("int")
    return lookup_join(members, counts, keys, "inner").withColumn("slice", slice_id)


def _prune_candidates(
    members: DataFrame, candidates: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Keep the members that can still reach the threshold without their unique shingles, which no other member has.

    Matching sets differ in at most ``(1 - threshold) / (1 + threshold)`` of their combined size. A member is flagged
    ``_LOOSE`` if its unique shingles alone exceed that fraction of its size, so two such members cannot match.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            sets = shingle_sets(batch["text"], shingle_words)
            node_ids = np.repeat(batch["node"].to_numpy(), list(map(len, sets)))
            yield pa.record_batch(
                {"node": node_ids, "shingle": np.concatenate(sets).view(np.int64)}
            )

    unique_counts = (
        candidates.join(members.select("node"), "node", "left_semi")
        .mapInArrow(explode_shingles, "node bigint, shingle bigint")
        .groupBy("shingle")
        .agg(count("*").alias("n"), F.min("node").alias("node"))
        .filter(col("n") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )
    size = col("size").cast("bigint")
    n_unique = zeroifnull("n_private")
    kind = col("kind") + when(
        (100 + percent) * n_unique > (100 - percent) * size, _LOOSE
    ).otherwise(0)
    eligible = members.join(unique_counts, "node", "left").filter(
        100 * (size - n_unique) >= percent * size
    )
    return eligible.select("group", "node", "size", kind.alias("kind"))


def _flag_largest_component(
    members: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Set ``_SETTLED`` on the members of each group's largest component."""
    return _flag_most_common_trait(
        relabel(members.withColumn("trait", col("node")), "trait", labels),
        _SETTLED,
        workspace,
    )


def _flag_largest_group_overlap(members: DataFrame, workspace: Workspace) -> DataFrame:
    """Set ``_GUEST`` on the largest subset of each group whose members first appear in the same earlier group."""
    first_group = F.min("group").over(Window.partitionBy("node"))
    unflagged = members.withColumns(
        {"kind": lit(0), "trait": nullif(first_group, "group")}
    )
    return _flag_most_common_trait(unflagged, _GUEST, workspace)


def _flag_most_common_trait(
    members: DataFrame, flag: int, workspace: Workspace
) -> DataFrame:
    """Set ``flag`` in ``kind`` for the members with their group's most frequent non-null ``trait``."""
    members = workspace.keep(members)
    counts = members.dropna(subset="trait").groupBy("group", "trait").count()
    most_common = counts.groupBy("group").agg(
        max_by("trait", struct("count", "trait")).alias("commonest")
    )
    kind = col("kind") + when(col("trait") == col("commonest"), flag).otherwise(0)
    return (
        lookup_join(members, most_common, ["group"])
        .withColumn("kind", kind)
        .drop("trait", "commonest")
    )


def _replicate_to_tiles(sliced: DataFrame) -> DataFrame:
    """Replicate each member to one ``tile`` (slice pair) for every slice in its group that it must be compared with.

    Each pair is compared once: the lower slice is the probe side (``probes``) and the higher is the build side
    (``stored``). A slice paired with itself is both.
    """
    slice_counts = sliced.groupBy("group", col("kind").alias("other_kind")).agg(
        F.max("n_slices").alias("n_others")
    )
    slice_key = array("kind", "slice")
    other_key = array("other_kind", "other_slice")
    return (
        lookup_join(sliced, slice_counts, ["group"], "inner")
        .filter(col("kind").bitwiseAND(col("other_kind")) == 0)
        .withColumn("other_slice", explode(indices(col("n_others"))))
        .withColumn(
            "tile", concat(least(slice_key, other_key), greatest(slice_key, other_key))
        )
        .withColumns(
            {"probes": slice_key <= other_key, "stored": slice_key >= other_key}
        )
    )


def _find_links_in_tile(
    tile: pa.Table, shingle_words: int, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    probe_rows, build_rows = (
        np.flatnonzero(tile[side]) for side in ("probes", "stored")
    )
    return SetTrie(
        shingle_sets(tile["text"].combine_chunks(), shingle_words), build_rows
    ).links(probe_rows, percent)


def _find_spanning_edges(
    tiles: DataFrame, candidates: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return a spanning forest of the matches within each tile, with at most one edge per member."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        roots = np.arange(len(nodes))
        for row, matches in _find_links_in_tile(tile, shingle_words, percent):
            should_merge = np.zeros(len(nodes), bool)
            should_merge[roots[matches]] = True
            roots[should_merge[roots]] = roots[row]
        is_edge = nodes != nodes[roots]
        return pa.table({"a": nodes[is_edge], "b": nodes[roots][is_edge]})

    tile_texts = tiles.select("group", "tile", "node", "probes", "stored").join(
        candidates, "node"
    )
    return tile_texts.groupBy("group", "tile").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )
