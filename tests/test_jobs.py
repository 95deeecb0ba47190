"""Tests for the side outputs that batch jobs publish. All malformed input is synthetic."""

import json
from datetime import date

import pytest

from herdpool.operators import quality as rules
from herdpool.plans import curation, downloads, quality
from herdpool.storage.versions import read_published
from herdpool.template import FEEDER_SHEET
from tests.support import (
    utc_timestamp,
    physical_plan,
    collect_sorted,
    make_status_record,
    table,
)

DAY = date(2024, 1, 1)
READING = {
    "sheet": FEEDER_SHEET,
    "animal_id": 1,
    "measured_at": utc_timestamp("2024-01-01"),
    "ch4": 300.0,
}


@pytest.fixture
def roster(spark):
    """Studies 1 and 2 pass the gate, 3 was reopened, 4 has no saved checklist, and 5 is not on the roster."""
    status_records = [make_status_record(n, n, "2026-03-01") for n in (1, 2, 3, 5)] + [
        make_status_record(9, 3, "2026-03-01", milk=None)
    ]
    studies = table(
        spark,
        "studies",
        [{"study_seq": n, "study_no": n} for n in (1, 2, 3, 4)],
        lab="A",
    )
    return studies, table(spark, "checklists", status_records)


def make_weight_sheet(study_seq: int, revision: int, *rows: list) -> list[dict]:
    numbered_rows = enumerate([["Weight (kg)", "Animal ID", "Date"], *rows], start=1)
    return [
        {
            "study_seq": study_seq,
            "revision": revision,
            "sheet": "BodyWeight",
            "row_no": n,
            "cells": c,
        }
        for n, c in numbered_rows
    ]


def test_download_jobs_report_unreadable_responses(spark, folder):
    page = json.dumps({"items": [{"share": "s", "schema": "m", "name": "t"}]})
    bodies = [
        ("shares", None),
        ("all-tables", page),
        ("all-tables", page[:-1]),
        ("query", "{}"),
        ("query", "{}\n{}\n{"),
    ]
    records = [
        {
            "response_id": n,
            "pull_id": min(n, 1),
            "request_kind": kind,
            "body": body,
        }
        for n, (kind, body) in enumerate(bodies)
    ]
    responses = table(spark, "share_responses", records, recipient_id=9)
    assert collect_sorted(
        downloads.list_shares(responses, folder)["unreadable_pages"],
        "response_id",
        "fault",
    ) == [(0, "no_body")]
    assert collect_sorted(
        downloads.list_tables(responses, folder)["unreadable_pages"],
        "response_id",
        "fault",
    ) == [(2, "not_json")]
    faulty_manifests = downloads.list_files(responses, folder)["faulty_manifests"]
    assert collect_sorted(faulty_manifests, "response_id", "fault", "body") == [
        (3, "too_short", "{}"),
        (4, "bad_line", "{}\n{}\n{"),
    ]
    assert collect_sorted(
        downloads.plan_downloads(responses, folder)["empty_pulls"]
    ) == [(0, 9)]


def test_gate_splits_all_input_rows_into_admitted_and_held(spark, folder, roster):
    gas = table(
        spark,
        "gas_measurements",
        [{"row_id": n, "study_seq": n} for n in (1, 1, 3, 5)],
        **READING,
    )
    outputs = curation.gate_pool({"gas": gas}, *roster, folder)
    assert (
        collect_sorted(outputs["admitted/gas"]),
        collect_sorted(outputs["held/gas"]),
    ) == (collect_sorted(gas)[:2], collect_sorted(gas)[2:])


def test_deduplication_preserves_columns_and_quarantines_null_keys(spark, folder):
    records = [
        {"device_id": "old"},
        {"device_id": "new", "ch4": None},
        {"animal_id": None},
    ]
    gas = table(spark, "gas_measurements", records, study_seq=1, **READING)
    outputs = curation.deduplicate_gas(gas, folder)
    assert (
        collect_sorted(outputs["measurements"], *gas.columns)
        == collect_sorted(gas)[1:2]
    )
    assert collect_sorted(outputs["quarantine"]) == collect_sorted(gas)[2:]


def test_weight_merge_is_atomic_and_idempotent(spark, folder):
    weight_records = [
        {"study_seq": s, "animal_id": a}
        for s, a in [(1, 1), (1, 2), (1, 3), (2, 1), (2, None)]
    ]
    production = table(
        spark,
        "production_records",
        weight_records,
        sheet="BodyWeight",
        record_date=DAY,
        weight_kg=500.0,
    )
    rows = [
        [weight, animal, "2024-01-01"]
        for weight, animal in [("500", "1"), ("510", "2"), ("", "4"), ("1", "x")]
    ]
    revisions = table(
        spark,
        "sheet_rows",
        make_weight_sheet(1, 1, ["1", "9", "2024-01-01"])
        + make_weight_sheet(1, 2, *rows),
    )
    initial = curation.initialise_weight_table(production, folder)
    assert collect_sorted(initial["quarantine"], "row_id") == [(5,)]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(curation, "write_table", lambda *_: 1 / 0)
        curation.merge_revised_weights(revisions, folder)
    assert collect_sorted(read_published(spark, folder, "weights")) == collect_sorted(
        initial["weights"]
    )

    first_run, second_run = (
        curation.merge_revised_weights(revisions, folder) for _ in range(2)
    )
    assert [row[-1] for row in collect_sorted(first_run["changes"])] == [
        "unchanged",
        "updated",
        "deleted",
        "inserted",
        "untouched",
    ]
    assert {row[-1] for row in collect_sorted(second_run["changes"])} == {
        "unchanged",
        "untouched",
    }
    assert collect_sorted(second_run["quarantine"], "row_no", "raw_cells") == [
        (5, ["x", "2024-01-01", "1"])
    ]
    expected = [
        (1, 1, DAY, 500.0),
        (1, 2, DAY, 510.0),
        (1, 4, DAY, None),
        (2, 1, DAY, 500.0),
    ]
    assert (
        collect_sorted(first_run["weights"])
        == collect_sorted(read_published(spark, folder, "weights"))
        == expected
    )


def test_quality_control_writes_per_study_feedback_for_custom_rules(spark, folder):
    records = [
        {"study_seq": 1, "airflow": 99.0},
        {"study_seq": 1},
        {"study_seq": -20_000, "airflow": 0.0},
    ]
    gas = table(spark, "gas_measurements", records)
    studies = table(spark, "studies", [{"study_seq": n} for n in (1, 2, -20_000)])
    custom_rules = [rules.InRange("airflow_range", "gas", ("airflow",), upper=60)]
    quality.run_quality_control({"gas": gas.union(gas)}, studies, folder, custom_rules)
    assert collect_sorted(quality.read_study_feedback(spark, folder, 2)) == [
        (2, "airflow_range", 0, 0)
    ]
    assert collect_sorted(quality.read_study_feedback(spark, folder, -20_000)) == [
        (-20_000, "airflow_range", 1, 1)
    ]
    failing_rows = quality.read_study_feedback(spark, folder, 1, "failing_rows")
    assert collect_sorted(failing_rows) == [
        (1, "airflow_range", "gas", 1, '{"airflow":99.0}')
    ]
    assert "PartitionFilters: [isnotnull(study_block" in physical_plan(failing_rows)
    with pytest.raises(ValueError, match="name of its own"):
        rules.failing_rows({"gas": gas}, custom_rules * 2, studies)
