"""Validate the skew-handling operators against brute-force reference results."""

import statistics
from datetime import date, timedelta

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, shiftright

from herdpool.operators.skew import (
    anti_join,
    exact_median,
    semi_join,
    find_large_groups,
    lookup_join,
    with_preceding_aggregate,
)
from herdpool.operators.spans import events_to_spans, merge_spans
from herdpool.operators.timelines import as_of_join
from herdpool.session import settings
from tests.support import (
    SMALL_CLUSTER_CONF,
    utc_timestamp,
    make_df,
    physical_plan,
    collect_sorted,
)

few_examples = hypothesis.settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, how):
    with settings(spark, SMALL_CLUSTER_CONF):
        facts = spark.range(90_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS x"
        )
        lookup = (
            facts.groupBy("key")
            .agg(F.max("x").alias("top"))
            .filter("top > 0 AND key != 1")
        )
        result = (
            lookup_join(facts, lookup, ["key"], how)
            .withColumn("x", F.hash("*"))
            .groupBy("key")
            .min("x")
        )
        assert len(result.collect()) == {"left": 667, "left_anti": 1}.get(how, 666)
        assert "skew=true" in physical_plan(result)


def test_semi_and_anti_joins_are_complementary_with_int_and_bigint_keys(spark):
    facts = make_df(
        spark, "x string, key bigint", [("a", 1), ("a", 1), ("b", None), ("c", 2)]
    )
    keys = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_sorted(semi_join(facts, keys, ["key"])) == [("a", 1), ("a", 1)]
    assert collect_sorted(anti_join(facts, keys, ["key"])) == [("b", None), ("c", 2)]


@few_examples
@hypothesis.given(
    st.dictionaries(
        st.tuples(st.sampled_from(["a", "b", None]), st.integers(-20, 20)),
        st.integers(0, 9),
    )
)
def test_running_totals_carry_across_blocks(spark, values):
    df = make_df(
        spark,
        "key string, place int, value int",
        [(*key, value) for key, value in values.items()],
    )
    running_totals = with_preceding_aggregate(
        df, "total", F.sum, col("value"), ["key"], ["place"], shiftright("place", 2)
    )
    actual = collect_sorted(running_totals)
    assert len(actual) == len(values)
    for key, position, _, total in actual:
        preceding = [
            value
            for (other_key, other_position), value in values.items()
            if other_key == key and other_position < position
        ]
        assert total == (sum(preceding) if preceding else None)


@few_examples
@hypothesis.given(
    st.lists(
        st.lists(st.integers(-12, 12).map(lambda n: n / 4), min_size=1), min_size=5
    )
)
def test_median_is_exact(spark, groups):
    df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, values in enumerate(groups) for x in values],
    )
    for threshold in (0, 3, 10**6):
        medians = exact_median(
            df, ["key"], "x", floor("x"), find_large_groups(df, ["key"], threshold)
        )
        assert collect_sorted(medians) == list(
            enumerate(map(statistics.median, groups))
        )


def test_as_of_join_applies_changes_from_effective_date_including_nulls(spark):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(5)]
    lookup_dates = make_df(
        spark,
        "key int, day date",
        [(1, d) for d in days] * 2 + [(2, days[4]), (None, days[4]), (1, None)],
    )
    changes = make_df(
        spark,
        "key int, day date, value string",
        [(1, days[1], "on"), (1, days[3], None), (None, days[0], "x")],
    )
    expected = [
        (1, days[1], "on"),
        (1, days[2], "on"),
        (1, days[3], None),
        (1, days[4], None),
    ]
    assert collect_sorted(as_of_join(lookup_dates, changes, ["key"], "day")) == expected


@few_examples
@hypothesis.given(
    st.lists(st.integers(-60, 60)), st.lists(st.integers(-60, 60), min_size=1)
)
def test_incremental_span_merge_with_late_events_matches_batch(spark, early, late):
    def to_timestamp(second):
        return utc_timestamp("1970-01-01") + timedelta(seconds=second)

    def make_spans(seconds):
        events = make_df(
            spark,
            "key int, at timestamp, n bigint",
            [(1, to_timestamp(second), 1) for second in seconds],
        )
        return events_to_spans(events, ["key"], "at", ["n"])

    sessions = []
    for second in sorted(early + late):
        if not sessions or second - sessions[-1][-1] > 10:
            sessions.append([])
        sessions[-1].append(second)
    merged = merge_spans(
        merge_spans(make_spans(early), ["key"], 10_000_000).union(make_spans(late)),
        ["key"],
        10_000_000,
    )
    assert collect_sorted(merged) == [
        (1, to_timestamp(session[0]), to_timestamp(session[-1]), len(session))
        for session in sessions
    ]
