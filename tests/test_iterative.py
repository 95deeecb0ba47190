"""Tests for iterative operators on edge cases that are rare in real data: long chains, cycles and hot nodes."""

import json
import statistics
from collections import defaultdict
from random import Random

import pytest

from herdpool.operators.catalog import parse_listing_pages
from herdpool.operators.components import connected_components
from herdpool.operators.identity import link_identities
from herdpool.operators.page_chains import audit_listing_chains
from herdpool.operators.recipes import expand_recipes
from herdpool.operators.trimming import trim_outliers
from herdpool.queries.definitions import load_sql_definition, with_views
from herdpool.sources.tables import read_table
from herdpool.template import FEEDER_SHEET
from tests.support import (
    assert_same_table,
    utc_timestamp,
    make_df,
    collect_sorted,
    run_sql,
    table,
)


def test_finds_connected_components_split_across_tasks(spark):
    shuffled = Random(1).sample(range(1000, 1200), 200)
    groups = [list(range(150)), shuffled, [-1, -2]]
    edges = (
        [edge for nodes in groups for edge in zip(nodes, nodes[1:])]
        + [(9000, n) for n in range(5000, 5100)]
        + [(7, 7)]
    )
    labels = collect_sorted(
        connected_components(
            make_df(spark, "x bigint, y bigint", edges), task_edges=40
        ),
        "node",
        "component",
    )
    components = defaultdict(list)
    for node, component in labels:
        components[component].append(node)
    assert sorted(components.values()) == sorted(
        map(sorted, [*groups, [*range(5000, 5100), 9000]])
    )
    assert all(component in nodes for component, nodes in components.items())


def test_links_animals_only_on_same_type_tags_containing_a_digit(spark):
    tags = [
        ("a1", None),
        (" A1", "9"),
        ("b2", "9"),
        ("9", "lost"),
        ("lost", "lost"),
        (None, None),
    ]
    animals = table(
        spark,
        "animals",
        [
            {"study_seq": n // 2, "ear_tag": e, "rfid": r}
            for n, (e, r) in enumerate(tags)
        ],
    )
    assert collect_sorted(link_identities(animals)) == [
        *((n, 1, 3, 2) for n in (1, 2, 3)),
        *((n, n, 1, 1) for n in (4, 5, 6)),
    ]


def test_recipe_expansion_handles_exponential_path_counts_and_reports_cycles(spark):
    depth = 40
    edges = [
        (f"{a}{n}", f"{b}{n + 1}", 50.0)
        for n in range(depth)
        for a in "LR"
        for b in "LR"
    ]
    edges += [(f"L{depth}", "hay", 100.0), (f"R{depth}", "salt", 100.0)]
    edges += [
        ("A", "B", 50.0),
        ("B", "C", 50.0),
        ("C", "A", 50.0),
        ("uses A", "A", 1.0),
        ("uses A", "hay", 99.0),
    ]
    records = [
        {"diet_code": code, "component": component, "amount": amount}
        for code, component, amount in edges
    ]
    shares, cyclic_diets = expand_recipes(
        table(spark, "diet_entries", records, study_seq=1, sheet="FeedComponents")
    )
    assert collect_sorted(shares.filter("diet_code = 'L0'")) == [
        (1, "L0", feed, 50.0, depth + 1) for feed in ("hay", "salt")
    ]
    assert shares.count() == 4 * depth + 2
    assert collect_sorted(cyclic_diets, "diet_code") == [
        ("A",),
        ("B",),
        ("C",),
        ("uses A",),
    ]


def test_pointer_doubling_matches_sql_definition(spark, messy_dir):
    pages = parse_listing_pages(
        read_table(spark, messy_dir, "share_responses"), "shares", "all-tables"
    )
    expected = run_sql(messy_dir, load_sql_definition("listing_chain_audit"))
    assert_same_table(audit_listing_chains(pages, short_listing=2).toArrow(), expected)


def test_long_pagination_chains_are_fully_traversed(spark):
    def make_listing(pull_id: int, n_pages: int, last_token: str | None) -> list[dict]:
        tokens = [None, *map(str, range(1, n_pages)), last_token]
        return [
            {
                "response_id": 1000 * pull_id + n,
                "pull_id": pull_id,
                "page_token": token,
                "body": json.dumps({"nextPageToken": next_token}),
            }
            for n, (token, next_token) in enumerate(zip(tokens, tokens[1:]))
        ]

    records = (
        make_listing(1, 300, None)
        + make_listing(2, 300, "150")
        + make_listing(3, 257, "lost")
        + make_listing(4, 256, "255")
    )
    pages = parse_listing_pages(
        table(spark, "share_responses", records, request_kind="shares"), "shares"
    )
    expected = [
        (1000, "complete", 300, 0),
        (2000, "loop", 300, 0),
        (3000, "broken", 257, 0),
        (4000, "loop", 256, 0),
    ]
    assert collect_sorted(audit_listing_chains(pages)) == expected


def expected_trimmed_stats(values: list[float]) -> tuple:
    retained, n_passes = values, 0
    while len(retained) > 1:
        mean, stddev = statistics.mean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            break
        retained, n_passes = inliers, n_passes + 1
    return (
        len(values),
        len(retained),
        n_passes,
        pytest.approx(statistics.mean(retained)),
        min(retained),
        max(retained),
    )


@pytest.mark.parametrize("large_series", [0, 20, 10**6])
def test_outlier_trimming_is_independent_of_large_series_threshold(spark, large_series):
    boundary_series = [300.0] * 17 + [297.0, 303.0]
    series = [
        [5.0],
        [0.1] * 30,
        boundary_series,
        [1.0] * 20 + [1 + 4.0**n for n in range(5)],
        [1.0, 1500.0],
    ]
    records = [
        {"animal_id": animal, "ch4": value}
        for animal, values in enumerate(series)
        for value in [*values, -999.0]
    ]
    gas = table(
        spark,
        "gas_measurements",
        records,
        study_seq=1,
        sheet=FEEDER_SHEET,
        measured_at=utc_timestamp("2024-01-01"),
    )
    actual = collect_sorted(
        trim_outliers(gas.union(gas.limit(5)), large_series=large_series)
    )
    assert actual == [
        (1, animal, FEEDER_SHEET, *expected_trimmed_stats(values))
        for animal, values in enumerate(series)
    ]


def test_outlier_trimming_matches_brute_force_on_pooled_data(spark, data_dir):
    sql = "-- uses: readings\nSELECT study_seq, animal_id, sheet, list(ch4) FROM readings GROUP BY ALL"
    series = sorted(
        tuple(row.values()) for row in run_sql(data_dir, with_views(sql)).to_pylist()
    )
    actual = collect_sorted(
        trim_outliers(read_table(spark, data_dir, "gas_measurements"))
    )
    assert actual == [
        (*key, *expected_trimmed_stats(values)) for *key, values in series
    ]
