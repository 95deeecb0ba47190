"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The layout trees of all pages on a host are merged into one. A node is important if its presentation and content vary
across pages; anything repeated on every page is site boilerplate. Low-importance branches are then pruned from each
page.

The merge is two aggregations by node, so partial aggregation reduces a host of any size before the shuffle. Pages
with the same nodes share a template, and the branches to keep are selected once per template.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from herdpool.llm.expressions import text_or_empty
from herdpool.llm.page_layout import ARTICLE, FURNITURE, MAIN, PLAIN, TABLE, parse_page
from herdpool.llm.ragged import split_batches_by_size
from herdpool.operators.skew import lookup_join
from herdpool.storage.scratch import Workspace

# Importance threshold, as a fraction of the importance of the page's most informative node.
LOW_IMPORTANCE = 0.5

# Weight of content in a node's importance; presentation accounts for the rest.
_CONTENT_WEIGHT = 0.8
# Entropy floor, so that a site whose pages are all identical still has main text.
_MIN_ENTROPY = 0.05
# Weight multiplier for text that the markup declares as main content.
_MARKUP_WEIGHT = 8
# Share of its parent's information a child must exceed to be the main branch, without and with the page title.
_DOMINANT_SHARE, _TITLED_SHARE = 0.7, 0.25

_NODE_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "parent": pa.int32(),
        "role": pa.string(),
        "has_title": pa.bool_(),
        "has_text": pa.bool_(),
    }
)
_BLOCK_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "text": pa.string(),
        "link_chars": pa.int32(),
        "repeated": pa.bool_(),
    }
)
_PAGE_SCHEMA = (
    "page_id bigint, url string, styles array<bigint>, "
    "nodes array<struct<key: bigint, parent: int, role: string, has_title: boolean, has_text: boolean>>, "
    "blocks array<struct<node: int, text: string, link_chars: int, repeated: boolean>>"
)


def extract_main_text(
    pages: DataFrame, low_importance: float = LOW_IMPORTANCE, trust_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order. A ``br`` ends a block. With ``trust_markup``, tags, roles and classes also affect scoring.
    This removes reader comments, which vary as much as articles do, and helps on hosts with a single page.

    Null or empty html produces empty text. Pages may have any length and depth, and need not be well formed. A page
    whose url is null or has no host is treated as its own site. Rows with null ids and duplicate rows are preserved.
    Ties between branches are broken by page order. Empty input produces an empty result.
    """
    with Workspace(pages.sparkSession) as workspace:
        parsed = workspace.result(
            parse_pages(pages).withColumn("template", xxhash64("nodes"))
        )
        tree = workspace.keep(build_site_style_tree(parsed))
        node_masks = workspace.result(
            _classify_template_nodes(parsed, tree, low_importance, trust_markup)
        )
    content = F.filter("blocks", lambda block: get("is_kept", block["node"]))
    return parsed.join(node_masks, "template").select(
        "page_id", "url", array_join(content["text"], "\n").alias("text")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``nodes``, ``styles`` and ``blocks``; see :mod:`~herdpool.llm.page_layout`."""
    host = lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )
    site = coalesce(nullif(host, lit("")), md5(text_or_empty("html")))
    columns = (
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        text_or_empty("html").alias("html"),
    )
    return pages.select(*columns, site.alias("site")).mapInArrow(
        _parse_batches, _PAGE_SCHEMA
    )


def build_site_style_tree(parsed: DataFrame) -> DataFrame:
    """Return one row per site and node with ``key``, ``n_pages``, mean ``chars`` and ``blocks``, and ``importance``.

    ``presentation`` is the entropy of the node's styles. ``content`` is one minus the length-weighted mean entropy of
    its distinct blocks' distribution across pages. Both use the site's page count as the log base, so they range
    from 0 for boilerplate to 1 where all pages differ. Importance is their weighted mean, discounted by link density.
    """
    n = col("n")
    length = col("length")
    n_pages = col("n_pages")
    site = col("nodes")[0]["key"].alias("site")
    style_stats = (
        parsed.select(site, inline(arrays_zip(col("nodes.key").alias("key"), "styles")))
        .groupBy("site", "key", "styles")
        .agg(count("*").alias("n"))
        .groupBy("site", "key")
        .agg(
            F.sum(n).alias("n_pages"),
            (log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)).alias("style_entropy"),
        )
    )
    content_stats = (
        parsed.select(col("nodes.key").alias("keys"), inline("blocks"))
        .groupBy(
            get("keys", col("node")).alias("key"),
            xxhash64("text"),
            F.length("text").alias("length"),
        )
        .agg(
            count_if(~col("repeated")).alias("n"),
            count("*").alias("uses"),
            F.sum("link_chars").alias("linked"),
        )
        .groupBy("key")
        .agg(
            (F.sum(length * log(n)) / F.sum(length)).alias("spread"),
            (F.sum("linked") / F.sum(length * col("uses"))).alias("link_share"),
            F.sum(length * col("uses")).alias("chars"),
            F.sum("uses").alias("blocks"),
        )
    )
    site_stats = parsed.groupBy(site).agg(log(count("*")).alias("base"))
    entropy = _CONTENT_WEIGHT * col("content") + (1 - _CONTENT_WEIGHT) * col(
        "presentation"
    )
    return (
        lookup_join(
            style_stats.join(content_stats, "key", "left"), site_stats, ["site"]
        )
        .fillna(0, ["spread", "link_share", "chars", "blocks"])
        .select(
            "site",
            "key",
            "n_pages",
            (col("chars") / n_pages).alias("chars"),
            (col("blocks") / n_pages).alias("blocks"),
            "link_share",
            coalesce(try_divide("style_entropy", "base"), lit(1.0)).alias(
                "presentation"
            ),
            (1 - coalesce(try_divide("spread", "base"), lit(0.0))).alias("content"),
        )
        .withColumn(
            "importance", greatest(entropy, lit(_MIN_ENTROPY)) * (1 - col("link_share"))
        )
    )


def select_content_nodes(
    nodes: Sequence[dict], low_importance: float = LOW_IMPORTANCE
) -> list[bool]:
    """Return a mask selecting a page's important nodes in the main branch and from the title up to that branch.

    A node's information score is its importance times its mean length. A table within the main branch is kept or
    dropped as a whole, since a label or a "Yes" on its own would be classified as boilerplate.
    """
    weights = _markup_weights(nodes)
    scores = [
        weight * node["importance"] * node["chars"] * node["has_text"]
        for node, weight in zip(nodes, weights)
    ]
    threshold = low_importance * nodes[scores.index(max(scores))]["importance"]
    important = [
        score > 0 and node["importance"] >= threshold
        for node, score in zip(nodes, scores)
    ]
    titles = [
        is_important and node["has_title"]
        for node, is_important in zip(nodes, important)
    ]

    branch = _find_main_branch(nodes, scores, titles, weights)
    end = branch + _subtree_sums(nodes, [1] * len(nodes))[branch]
    start = (
        branch
        if any(titles[branch:end])
        else max((i for i in range(branch) if titles[i]), default=branch)
    )
    n_important = _subtree_sums(nodes, important)
    tables = {
        i
        for i in range(branch + 1, end)
        if nodes[i]["role"] == TABLE and n_important[i]
    }
    return [
        start <= i < end
        and (
            important[i]
            or weights[i] > 0
            and not tables.isdisjoint((i, node["parent"]))
        )
        for i, node in enumerate(nodes)
    ]


def _find_main_branch(
    nodes: Sequence[dict],
    scores: Sequence[float],
    titles: Sequence[bool],
    weights: Sequence[int],
) -> int:
    """Descend from the root while one child dominates the information score, stopping at an article node."""
    subtree_scores = _subtree_sums(nodes, scores)
    n_titles = _subtree_sums(nodes, titles)
    n_blocks = _subtree_sums(nodes, [node["blocks"] for node in nodes])
    n_declared = _subtree_sums(nodes, [weight == _MARKUP_WEIGHT for weight in weights])

    def is_main_branch(child: int, parent: int) -> bool:
        # A single paragraph or a child of a title node only qualifies if the markup declares it as main content.
        is_declared = (
            nodes[child]["role"] == ARTICLE
            or n_declared[child]
            and weights[parent] != _MARKUP_WEIGHT
        )
        if not is_declared and (n_blocks[child] <= 1 or titles[parent]):
            return False
        has_all_titles = n_titles[child] == n_titles[parent] > 0
        return (
            subtree_scores[child]
            > (_TITLED_SHARE if has_all_titles else _DOMINANT_SHARE)
            * subtree_scores[parent]
        )

    branch = 0
    for i, node in enumerate(nodes):
        if (
            node["parent"] == branch
            and nodes[branch]["role"] != ARTICLE
            and is_main_branch(i, branch)
        ):
            branch = i
    return branch


def _markup_weights(nodes: Sequence[dict]) -> list[int]:
    """Return each node's weight: 0 within boilerplate, ``_MARKUP_WEIGHT`` within main content, otherwise 1.

    A node that wraps the main content is not treated as boilerplate, regardless of its markup.
    """
    subtree_scores = _subtree_sums(
        nodes, [node["importance"] * node["chars"] * node["has_text"] for node in nodes]
    )
    n_titles = _subtree_sums(nodes, [node["has_title"] for node in nodes])
    is_main = [
        node["role"] == MAIN or node["role"] == ARTICLE and n > 0
        for node, n in zip(nodes, n_titles)
    ]
    n_main = _subtree_sums(nodes, is_main)
    weights = [1]
    for i, node in enumerate(nodes[1:], start=1):
        is_wrapper = (
            n_main[i]
            or n_titles[i]
            and 2 * subtree_scores[i] > subtree_scores[0]
            and not n_main[0]
        )
        inherited = (
            0
            if node["role"] == FURNITURE and not is_wrapper
            else weights[node["parent"]]
        )
        weights.append(
            _MARKUP_WEIGHT
            if inherited and node["role"] in (MAIN, ARTICLE)
            else inherited
        )
    return weights


def _subtree_sums(nodes: Sequence[dict], values: Sequence[float]) -> list[float]:
    sums = list(values)
    for i in range(len(nodes) - 1, 0, -1):
        sums[nodes[i]["parent"]] += sums[i]
    return sums


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "html"):
        page_styles, page_nodes, page_blocks = [], [], []
        for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
            nodes, blocks = parse_page(site, html)
            text_nodes = {block.node for block in blocks}
            page_styles.append([node.style for node in nodes])
            page_nodes.append(
                [
                    (n.key, n.parent, n.role, n.has_title, i in text_nodes)
                    for i, n in enumerate(nodes)
                ]
            )
            page_blocks.append(blocks)
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "styles": pa.array(page_styles, pa.list_(pa.int64())),
                "nodes": pa.array(page_nodes, pa.list_(_NODE_TYPE)),
                "blocks": pa.array(page_blocks, pa.list_(_BLOCK_TYPE)),
            }
        )


def _classify_template_nodes(
    parsed: DataFrame, tree: DataFrame, low_importance: float, trust_markup: bool
) -> DataFrame:
    """Compute the ``is_kept`` node mask for each ``template``. Group size is bounded by one page's node count."""

    @arrow_udf("array<boolean>")
    def classify_nodes(templates: pa.Array) -> pa.Array:
        return pa.array(
            (
                select_content_nodes(nodes.as_py(), low_importance)
                for nodes in templates
            ),
            pa.list_(pa.bool_()),
        )

    role = col("role") if trust_markup else lit(PLAIN)
    node = struct(
        "number",
        "parent",
        role.alias("role"),
        "has_title",
        "has_text",
        "importance",
        "chars",
        "blocks",
    )
    return (
        parsed.select("template", posexplode("nodes").alias("number", "node"))
        .select("template", "number", "node.*")
        .distinct()
        .join(tree, "key")
        .groupBy("template")
        .agg(sort_array(collect_list(node)).alias("nodes"))
        .select("template", classify_nodes("nodes").alias("is_kept"))
    )
