"""Pagination audit that follows each listing's page tokens to check whether a pull fetched the whole catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    min_by,
    size,
    struct,
    to_json,
    try_element_at,
    when,
)

from herdpool.operators.skew import lookup_join
from herdpool.storage.scratch import Workspace, materialize, materialize_and_count

MAX_SHORT_LISTING_PAGES = 256

# An empty token ends a listing and never points to a page, so it is a safe sentinel for the first page.
_FIRST_PAGE_TOKEN = ""


def audit_listing_chains(
    pages: DataFrame, short_listing: int = MAX_SHORT_LISTING_PAGES
) -> DataFrame:
    """Traverse each listing from its first page and report the outcome and the number of unreached pages.

    ``outcome`` is ``complete``, ``no_start``, ``unreadable``, ``broken`` (the next page is not in the log) or
    ``loop``. Listings of up to ``short_listing`` responses are traversed within a single row. Longer ones use
    pointer doubling, which takes O(log n) joins for n pages.
    """
    token = col("page_token")
    next_token = col("next_token")
    terminal_status = when(col("fault").isNotNull(), "unreadable").when(
        next_token.isNull() | (next_token == ""), "complete"
    )
    step = struct(
        when(next_token != "", next_token).alias("next_token"),
        terminal_status.alias("ending"),
    )
    steps = materialize(
        pages.groupBy(
            to_json(struct("pull_id", "request_kind", "share_name")).alias("listing"),
            when(token.isNull(), _FIRST_PAGE_TOKEN)
            .when(token != "", token)
            .alias("token"),
        )
        .agg(
            min_by(step, "response_id").alias("step"),
            F.min("response_id").alias("page"),
            count("*").alias("n"),
        )
        .select("listing", "token", "page", "n", "step.*")
    )
    listings = steps.groupBy("listing").agg(
        F.min("page").alias("listing_id"), F.sum("n").alias("n_responses")
    )
    is_short = col("n_responses") <= short_listing
    steps, n_long_steps = materialize_and_count(
        lookup_join(steps, listings, ["listing"]).drop("listing", "n"), ~is_short
    )

    traversals = _traverse_in_row(steps.filter(is_short))
    if n_long_steps:
        traversals = traversals.unionByName(
            _traverse_by_pointer_doubling(steps.filter(~is_short))
        )
    return traversals.select(
        "listing_id",
        when(col("n_pages") == 0, "no_start")
        .otherwise(col("outcome"))
        .alias("outcome"),
        "n_pages",
        (col("n_responses") - col("n_pages")).alias("n_unreached"),
    )


def _traverse_in_row(steps: DataFrame) -> DataFrame:
    map_entry = when(
        col("token").isNotNull(), struct("token", struct("next_token", "ending"))
    )

    def get_last_step(path):
        return try_element_at("steps", try_element_at(path, lit(-1)))

    def extend_path(path, _):
        next_token = get_last_step(path)["next_token"]
        is_unvisited = map_contains_key("steps", next_token) & ~array_contains(
            path, next_token
        )
        return when(is_unvisited, array_append(path, next_token)).otherwise(path)

    initial_path = F.filter(map_keys("steps"), lambda token: token == _FIRST_PAGE_TOKEN)
    last_step = get_last_step(col("path"))
    fallback_outcome = when(
        map_contains_key("steps", last_step["next_token"]), "loop"
    ).otherwise("broken")
    return (
        steps.groupBy("listing_id", "n_responses")
        .agg(map_from_entries(collect_list(map_entry)).alias("steps"))
        .withColumn("path", aggregate(map_keys("steps"), initial_path, extend_path))
        .select(
            "listing_id",
            "n_responses",
            size("path").cast("bigint").alias("n_pages"),
            coalesce(last_step["ending"], fallback_outcome).alias("outcome"),
        )
    )


def _traverse_by_pointer_doubling(steps: DataFrame) -> DataFrame:
    """Traverse listings by pointer doubling until no new pages are reached.

    After k iterations, ``jump`` points 2**k pages ahead and the first 2**k pages of each chain are ``reached``.
    """
    reached, jump = col("reached"), col("jump")
    targets = steps.select(
        "listing_id", col("token").alias("next_token"), col("page").alias("jump")
    )
    initial_state = lookup_join(steps, targets, ["listing_id", "next_token"]).select(
        "listing_id",
        "n_responses",
        "page",
        "jump",
        coalesce("ending", when(jump.isNull(), "broken")).alias("ending"),
        col("token").eqNullSafe(_FIRST_PAGE_TOKEN).alias("reached"),
    )
    with Workspace(steps.sparkSession) as workspace:
        state, n_reached = workspace.keep_counting(initial_state, reached)
        prev_n_reached = 0
        while n_reached > prev_n_reached:
            prev_state, prev_n_reached = state, n_reached
            reached_targets = (
                state.filter(reached)
                .select(jump.alias("page"), lit(True).alias("landed"))
                .distinct()
            )
            next_jumps = state.select(
                col("page").alias("jump"), jump.alias("double_jump")
            )
            next_state = (
                lookup_join(
                    state.join(reached_targets, "page", "left"), next_jumps, ["jump"]
                )
                .withColumns(
                    {
                        "jump": col("double_jump"),
                        "reached": reached | col("landed").isNotNull(),
                    }
                )
                .drop("double_jump", "landed")
            )
            state, n_reached = workspace.keep_counting(next_state, reached)
            workspace.drop(prev_state)
        outcome = coalesce(F.max(when(reached, col("ending"))), lit("loop"))
        by_listing = state.groupBy("listing_id", "n_responses")
        return workspace.result(
            by_listing.agg(count_if(reached).alias("n_pages"), outcome.alias("outcome"))
        )
