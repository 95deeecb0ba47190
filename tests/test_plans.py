"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from herdpool.operators import quality
from herdpool.operators.checklist import with_admission
from herdpool.operators.measurements import without_copies
from herdpool.queries import all_queries
from herdpool.session import settings
from herdpool.sources.tables import read_pool, read_tables
from tests.support import make_df, physical_plan, collect_sorted


@pytest.fixture
def plan_of(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield lambda name: physical_plan(all_queries()[name](spark, data_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("daily_emissions")
    assert "GreaterThan(ch4,0.0), LessThanOrEqual(ch4,1500.0)" in plan
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert columns == [
        "row_id",
        "study_seq",
        "sheet",
        "animal_id",
        "measured_at",
        "ch4",
        "co2",
    ]


@pytest.mark.parametrize(
    "name", ["audit_workbook_roster", "official_submissions", "submission_tracker"]
)
def test_file_name_audits_do_not_read_file_bytes(plan_of, name):
    assert "file_bytes" not in plan_of(name)


@pytest.mark.parametrize("name", ["low_emitters", "review_sample"])
def test_top_n_queries_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "checklist_gate",
        "audit_completion_order",
        "assign_treatments",
        "period_conflicts",
        "catalog_changes",
    ],
)
def test_plan_avoids_single_partition_forced_broadcast_and_collect_list(
    spark, plan_of, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search("SinglePartition|Broadcast|collect_list", plan_of(name))


def test_breed_vocabulary_is_broadcast(plan_of):
    assert "SortMergeJoin" not in plan_of("resolve_breeds")


def test_admission_scans_input_table_once(spark, data_dir):
    gas, studies = read_tables(spark, data_dir, "gas_measurements", "studies")
    assert (
        physical_plan(with_admission(gas, studies)).count("gas_measurements.parquet")
        == 1
    )


@pytest.mark.parametrize(
    ("n_repeated", "exchanges"), [(0, set()), (2, {"Broadcast", ""}), (3, {""})]
)
def test_duplicate_ids_are_broadcast_only_up_to_threshold(spark, n_repeated, exchanges):
    rows = [(None if row_id % 2 else "note", row_id) for row_id in range(10)]
    df = make_df(spark, "remarks string, row_id bigint", rows + 2 * rows[:n_repeated])
    deduplicated = without_copies(df, broadcast_ids=2)
    assert (
        set(re.findall(r"\b(Broadcast|)Exchange", physical_plan(deduplicated)))
        == exchanges
    )
    assert sorted(collect_sorted(deduplicated), key=lambda row: row[1]) == rows


def test_quality_rules_share_scans_filtered_to_admitted_studies(spark, data_dir):
    def get_gas_scan_consumers(rules) -> list[str]:
        """Return the first join or aggregate downstream of each gas_measurements scan."""
        failures = quality.failing_rows(
            read_pool(spark, data_dir), rules, *read_tables(spark, data_dir, "studies")
        )
        plan_fragments = physical_plan(failures).split("gas_measurements.parquet")[:-1]
        return [
            re.findall("LeftSemi|LeftOuter|Aggregate", fragment)[-1]
            for fragment in plan_fragments
        ]

    assert get_gas_scan_consumers(quality.RELEASE_RULES) == ["LeftSemi"]
    assert get_gas_scan_consumers(quality.STANDARD_RULES) == ["LeftSemi"] * 2
