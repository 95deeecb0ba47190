"""Reconstruct the catalog visible to each recipient from the logged listing pages of their download runs (pulls)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    lower,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from herdpool.functions.json import is_object, parse_json_strict
from herdpool.functions.names import export_stem
from herdpool.functions.planning import prevent_inlining
from herdpool.operators.skew import id_block, lookup_join, with_preceding_aggregate
from herdpool.operators.timelines import stack_version_pairs, with_previous_version

SHARE_LISTING = "shares"
TABLE_LISTING = "all-tables"
TABLE_KEY = ("share_name", "schema_name", "table_name")

_PAGE_SCHEMA = "items array<struct<share: string, schema: string, name: string>>, nextPageToken string"


def parse_listing_pages(responses: DataFrame, *kinds: str) -> DataFrame:
    """Parse the responses of the given kinds into ``items``, ``next_token`` and, if unreadable, ``fault``."""
    body = col("body")
    parse_error = (
        when(body.isNull(), "no_body")
        .when(col("page").isNull(), "not_json")
        .when(~is_object(body), "not_an_object")
    )
    return (
        responses.filter(col("request_kind").isin(*kinds))
        .withColumn("page", prevent_inlining(parse_json_strict(body, _PAGE_SCHEMA)))
        .withColumns(
            {
                "items": col("page.items"),
                "next_token": col("page.nextPageToken"),
                "fault": parse_error,
            }
        )
        .drop("body", "page")
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that failed to parse and so contribute no items, with the reason in ``fault``."""
    return pages.filter(col("fault").isNotNull()).select(
        "response_id", "pull_id", "request_kind", "share_name", "page_token", "fault"
    )


def extract_catalog_shares(pages: DataFrame) -> DataFrame:
    """Return each pull's share names with their occurrence counts, numbered by first appearance."""
    shares = (
        pages.select(
            "pull_id",
            "response_id",
            posexplode("items.name").alias("position", "share_name"),
        )
        .filter(col("share_name") != "")
        .groupBy("pull_id", "share_name")
        .agg(
            F.min(struct("response_id", "position")).alias("first"),
            count("*").alias("n_listed"),
        )
    )
    numbered = with_preceding_aggregate(
        shares,
        "n_before",
        F.sum,
        lit(1),
        ["pull_id"],
        ["first"],
        id_block("first.response_id"),
    )
    share_no = (zeroifnull("n_before") + 1).cast("int")
    return numbered.select(
        "pull_id", "share_name", share_no.alias("share_no"), "n_listed"
    )


def extract_catalog_tables(pages: DataFrame) -> DataFrame:
    """Explode each pull's table listings into one row per item, numbered in listing order. Duplicates are kept."""
    non_empty_pages = pages.filter(size("items") > 0).select(
        "pull_id", "response_id", "items"
    )
    with_offsets = with_preceding_aggregate(
        non_empty_pages,
        "n_before",
        F.sum,
        size("items"),
        ["pull_id"],
        ["response_id"],
        id_block("response_id"),
    )
    return with_offsets.select(
        "*", posexplode("items").alias("position", "item")
    ).select(
        "pull_id",
        (zeroifnull("n_before") + col("position") + 1).cast("int").alias("list_no"),
        "response_id",
        col("item.share").alias("share_name"),
        col("item.schema").alias("schema_name"),
        col("item.name").alias("table_name"),
    )


def get_distinct_tables(pages: DataFrame) -> DataFrame:
    """Return each pull's distinct tables that have a fully qualified name."""
    return (
        pages.select("pull_id", inline("items").alias(*TABLE_KEY)).dropna().distinct()
    )


def build_export_stems(tables: DataFrame) -> DataFrame:
    """Add the Unicode and ASCII export names of each listed table, and flag name collisions within a pull.

    Names that differ only in case also collide, since many file systems are case-insensitive.
    """
    stems = tables.withColumns(
        {
            "stem": export_stem(*TABLE_KEY),
            "ascii_stem": export_stem(*TABLE_KEY, ascii_only=True),
        }
    )
    flagged = stems
    for stem_col, flag_col in (("stem", "collides"), ("ascii_stem", "ascii_collides")):
        collisions = (
            stems.groupBy("pull_id", lower(stem_col).alias("file"))
            .count()
            .filter(col("count") > 1)
        )
        flagged = (
            lookup_join(
                flagged.withColumn("file", lower(stem_col)),
                collisions,
                ["pull_id", "file"],
            )
            .withColumn(flag_col, col("count").isNotNull())
            .drop("file", "count")
        )
    return flagged


def get_pulls(responses: DataFrame) -> DataFrame:
    """Return the distinct ``pull_id`` and ``recipient_id`` pairs."""
    return responses.select("pull_id", "recipient_id").distinct()


def empty_pulls(pulls: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the pulls that listed no tables and so had nothing to download."""
    return pulls.join(tables.select("pull_id").distinct(), "pull_id", "left_anti")


def catalog_changes(pulls: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the tables ``added`` to or ``removed`` from a recipient's catalog since their previous pull."""
    pull_pairs = with_previous_version(pulls, ["recipient_id"], "pull_id").dropna(
        subset="previous_pull_id"
    )
    return (
        stack_version_pairs(tables, pull_pairs, [], "pull_id")
        .groupBy("pull_id", *TABLE_KEY, "recipient_id", "previous_pull_id")
        .agg(
            when(F.min("is_new"), "added")
            .when(~F.max("is_new"), "removed")
            .alias("change_kind")
        )
        .dropna(subset="change_kind")
    )
