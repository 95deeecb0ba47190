"""Test that task count, not task size, grows with table size, regardless of the shuffle partition setting."""

import re
from datetime import date, timedelta

import pytest

from herdpool.operators import emissions, nutrients, skew
from herdpool.plans.curation import gate_pool
from herdpool.session import settings
from herdpool.template import NUTRIENT_SHEET
from tests.support import (
    utc_timestamp,
    physical_plan,
    collect_sorted,
    make_status_record,
    table,
)


@pytest.fixture(autouse=True)
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 4)


@pytest.fixture
def gas(spark):
    """Return two readings per day over two days for 50 animals, with every row duplicated."""
    records = [
        {
            "row_id": 1000 * (4 * animal_id + 2 * day + reading_idx),
            "animal_id": animal_id,
            "measured_at": utc_timestamp(f"2024-01-0{day}"),
        }
        | {"ch4": 100.0 * day + 2 * reading_idx, "co2": 9000.0 * reading_idx}
        for animal_id in range(50)
        for day in (1, 2)
        for reading_idx in (0, 1)
    ]
    return table(spark, "gas_measurements", records * 2, study_seq=1, sheet="S")


def shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash shuffle in the physical plan, from last shuffle to first."""
    return list(
        map(
            int,
            re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", physical_plan(df)),
        )
    )


def test_repeatability_scales_partitions_until_final_study_aggregation(gas):
    result = emissions.emission_repeatability(gas)
    assert min(shuffle_partition_counts(result)[1:]) >= 100
    assert collect_sorted(result) == [(1, "S", 50, 100, 0.0, 5000.0, 0.0)]


def test_nutrient_intake_assigns_diets_in_many_tasks_and_joins_nutrients_without_sorting(
    spark,
):
    start_date = date(2024, 1, 1)
    defaults = {"study_seq": 1, "treatment_group": "g", "diet_code": "d"}
    animal_records = [
        {"animal_id": animal_id, "record_date": start_date + timedelta(animal_id)}
        for animal_id in range(200)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = nutrients.nutrient_intake(
            table(
                spark,
                "intake_records",
                animal_records,
                sheet="IntakePerDay",
                dmi_kg=20.0,
                **defaults,
            ),
            table(spark, "animals", animal_records, **defaults),
            table(spark, "trial_periods", [{"period_start": start_date}], **defaults),
            table(
                spark,
                "diet_entries",
                [{"component": "CP", "amount": 15.0}],
                sheet=NUTRIENT_SHEET,
                **defaults,
            ),
        )
        assert len(result.inputFiles()) > 30 and "Sort" not in physical_plan(result)
    assert collect_sorted(result) == [
        (1, animal_id, start_date + timedelta(animal_id), "CP", "d", 20.0, 3.0)
        for animal_id in range(200)
    ]


def test_daily_emissions_scales_partitions_for_every_shuffle(gas):
    result = emissions.daily_emissions(gas)
    assert min(shuffle_partition_counts(result)) >= 100
    daily_stats = [
        (date(2024, 1, 1), 2, 101.0, 9000.0, 101.0, 1),
        (date(2024, 1, 2), 2, 201.0, 9000.0, 151.0, 2),
    ]
    assert collect_sorted(result) == [
        (1, animal_id, "S", *stats) for animal_id in range(50) for stats in daily_stats
    ]


def test_admission_writes_admitted_and_held_rows_without_sorting(spark, folder):
    animals = table(
        spark, "animals", [{"study_seq": i % 2} for i in range(4)]
    ).coalesce(1)
    studies = table(spark, "studies", [{"study_seq": 1}])
    checklists = table(spark, "checklists", [make_status_record(1, 1, "2026-03-01")])
    output_tables = gate_pool({"animals": animals}, studies, checklists, folder)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "admission" in plan and "WriteFiles" in plan and "Sort" not in plan
    assert collect_sorted(output_tables["admitted/animals"], "row_id") == [(2,), (4,)]
    assert collect_sorted(output_tables["held/animals"], "row_id") == [(1,), (3,)]
