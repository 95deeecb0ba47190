"""Small synthetic cases with hand-computed results, to catch logic errors shared by the code and the SQL."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from herdpool.queries import all_queries
from herdpool.sources.breeds import load_breed_vocabulary
from herdpool.sources.tables import table_path
from herdpool.template import FEEDER_SHEET, NUTRIENT_SHEET
from tests.support import (
    make_arrow_table,
    utc_timestamp,
    collect_sorted,
    make_status_record,
)

BREED_LINES = [
    "﻿Breed\xa0name,3,2,Annex",
    '"Fen, ""black""",FEN,FB,2.1',
    "Moor Red,RED,-,",
    "Dale Red,RED,,-",
    "Fb,XFB,XF,",
]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query over the given records, with ``study_seq`` defaulting to 1."""

    def run_query(query_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        for name, records in tables.items():
            pq.write_table(
                make_arrow_table(name, records, study_seq=1),
                table_path(str(tmp_path), name),
            )
        return collect_sorted(all_queries()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def make_study_records(n: int, **overrides) -> list[dict]:
    return [
        {
            "study_seq": seq,
            "lab": "A",
            "study_no": seq,
            "agreed_order": seq,
            **overrides,
        }
        for seq in range(1, n + 1)
    ]


def files(*names: str, **overrides) -> list[dict]:
    return [
        {"workbook_id": n, "file_name": name, "copy_kind": "shared", **overrides}
        for n, name in enumerate(names, 1)
    ]


def make_sheet_rows(sheet: str, revision: int, *rows: list[str]) -> list[dict]:
    return [
        {"revision": revision, "sheet": sheet, "row_no": n, "cells": cells}
        for n, cells in enumerate(rows, 1)
    ]


def test_checklist_gate_resets_completion_on_reopen_and_breaks_ties_by_arrival_order(
    answer,
):
    checklists = [
        make_status_record(1, 1, "2026-03-01"),
        make_status_record(2, 1, "2026-03-02", milk="In progress"),
        make_status_record(3, 1, "2026-03-05 23:30", milk="Not relevant"),
        make_status_record(4, 1, "2026-03-09"),
        make_status_record(5, 2, "2026-03-01"),
        make_status_record(6, 2, "2026-03-01", milk="completed", bodyweight=None),
        make_status_record(7, 3, "2026-03-04"),
        make_status_record(8, 3, "2026-03-03", milk=None),
    ]
    assert answer(
        "checklist_gate", studies=make_study_records(4), checklists=checklists
    ) == [
        (1, True, 0, date(2026, 3, 5)),
        (2, False, 2, None),
        (3, True, 0, date(2026, 3, 4)),
        (4, False, 15, None),
    ]


def test_day_30_is_on_time_and_day_31_is_late(answer):
    received_dates = [
        date(2026, 3, 1),
        date(2026, 3, 1),
        date(2026, 5, 2),
        date(2026, 5, 1),
        None,
    ]
    studies = [
        {**study, "links_received": day}
        for study, day in zip(make_study_records(5), received_dates)
    ]
    checklists = [
        make_status_record(1, 1, "2026-03-31 23:59"),
        make_status_record(2, 2, "2026-04-01"),
        make_status_record(3, 4, "2026-06-02"),
    ]
    actual = answer(
        "deadline_status",
        "study_seq",
        "deadline_state",
        "days_over",
        studies=studies,
        checklists=checklists,
    )
    assert actual == [
        (1, "on_time", 0),
        (2, "late", 1),
        (3, "open", 0),
        (4, "overdue", 1),
        (5, "unknown", None),
    ]


def test_study_is_out_of_order_only_if_predecessor_is_incomplete_or_completes_on_later_date(
    answer,
):
    completion_times = {
        1: "2026-03-05 20:00",
        2: "2026-03-05 08:00",
        3: "2026-03-04",
        5: "2026-03-09",
    }
    checklists = [
        make_status_record(study_seq, study_seq, saved_at)
        for study_seq, saved_at in completion_times.items()
    ]
    actual = answer(
        "audit_completion_order",
        "study_seq",
        "out_of_order",
        studies=make_study_records(5),
        checklists=checklists,
    )
    assert actual == [(1, False), (2, False), (3, True), (4, False), (5, True)]


def test_cleared_status_is_not_forward_filled(answer):
    notes = {
        "entry_id": 3,
        "saved_at": utc_timestamp("2026-02-01"),
        "row_label": "Notes",
        "milk": "to follow",
    }
    checklists = [
        make_status_record(1, 1, "2026-03-01"),
        make_status_record(2, 1, "2026-03-02", milk=None),
        notes,
    ]
    actual = {
        sheet: cells
        for sheet, *cells in answer(
            "checklist_long", "sheet", "status", "notes", checklists=checklists
        )
    }
    assert (len(actual), actual["milk"], actual["bodyweight"]) == (
        15,
        [None, "to follow"],
        ["Completed", None],
    )


def test_lab_name_can_contain_underscores_and_digits(answer):
    actual = answer(
        "parse_workbook_names",
        workbooks=files("007_Fen_2_Lab_12.xlsx", "8_A_1", "9_A.xlsx", "1_A_1.XLSX"),
    )
    assert actual[:2] == [(1, True, 7, "Fen_2_Lab", 12), (2, True, 8, "A", 1)]
    assert actual[2:] == [
        (workbook_id, False, None, None, None) for workbook_id in (3, 4)
    ]


def test_roster_audit_reports_each_finding_type(answer):
    workbooks = files(
        "001_A_1.xlsx",
        "002_A_2.xlsx",
        "2_A_2.xlsx",
        "003_B_3.xlsx",
        "009_A_9.xlsx",
        "notes.xlsx",
    )
    assert answer(
        "audit_workbook_roster",
        "study_seq",
        "finding",
        studies=make_study_records(4),
        workbooks=workbooks,
    ) == [
        (None, "malformed"),
        (1, "ok"),
        (2, "duplicate"),
        (3, "name_mismatch"),
        (4, "missing"),
        (9, "unregistered"),
    ]


def test_email_comparison_ignores_case_and_surrounding_whitespace(answer):
    workbooks = files(
        "001_A_1.xlsx",
        shared_with=["DM@a.example ", "x@a.example", "X@a.example", None, " "],
    )
    studies = make_study_records(1, data_manager=" dm@A.example")
    assert answer("official_submissions", studies=studies, workbooks=workbooks) == [
        (1, 1, True, 1, True)
    ]


def test_earlier_valid_revision_does_not_verify_study(answer):
    def make_revision(revision: int, *weights: str) -> list[dict]:
        return make_sheet_rows(
            "BodyWeight",
            revision,
            ["animalid", "date", "weightkg"],
            *(["1", "2024-01-01", w] for w in weights),
        )

    sheet_rows = (
        make_revision(1, "0", "5,5", "500")
        + make_revision(2, "1500")
        + make_revision(5, "1500.1", "500")
    )
    assert answer("verification_status", sheet_rows=sheet_rows) == [
        (1, 3, 5, 2, 1, 2, False)
    ]


def test_load_breed_vocabulary_handles_irregular_header_and_quoted_fields(
    spark, tmp_path
):
    (tmp_path / "breeds.csv").write_text("\r\n".join(BREED_LINES), encoding="utf-8")
    assert collect_sorted(
        load_breed_vocabulary(spark, str(tmp_path / "breeds.csv"))
    ) == [
        ("Dale Red", "RED", None, None, True),
        ("Fb", "XFB", "XF", None, False),
        ('Fen, "black"', "FEN", "FB", "2.1", False),
        ("Moor Red", "RED", None, None, True),
    ]


def test_breed_name_takes_precedence_over_code_and_shared_code_is_ambiguous(answer):
    lines = [{"line_no": n, "line_text": line} for n, line in enumerate(BREED_LINES)]
    animals = [{"breed": breed} for breed in (" fb", "xf", "red", "-", "Fenn")]
    assert answer("resolve_breeds", animals=animals, breed_lines=lines) == [
        (1, "matched", "name", "Fb", "XFB"),
        (2, "matched", "code2", "Fb", "XFB"),
        (3, "ambiguous", "code3", None, None),
        (4, "missing", None, None, None),
        (5, "unknown", None, None, None),
    ]


def test_only_amylase_treated_ash_free_fiber_is_standard(answer):
    entries = [
        {"sheet": NUTRIENT_SHEET, "component": code}
        for code in ("aNDFom", "ADFom", "aADF", "ndf")
    ]
    assert [
        row[3:] for row in answer("classify_fiber_fractions", diet_entries=entries)
    ] == [
        ("NDF", True, True, True),
        ("ADF", False, True, False),
        ("ADF", True, False, False),
        (None, None, None, None),
    ]


def test_periods_that_share_one_day_overlap(answer):
    periods = [
        {
            "treatment_group": "g",
            "period_start": date(2024, 1, start),
            "period_end": end and date(2024, 1, end),
        }
        for start, end in [(1, 10), (10, 12), (13, 14), (18, None), (25, 26), (9, 8)]
    ]
    assert answer("period_conflicts", trial_periods=periods) == [
        (1, True, 1, None),
        (2, True, 1, 0),
        (3, True, 0, 0),
        (4, True, 1, 3),
        (5, True, 1, 0),
        (6, False, None, None),
    ]


def test_calibration_takes_effect_at_utc_midnight(answer):
    factors = [
        ("2024-01-02", "1.5"),
        ("2024-01-03", "9"),
        ("2024-01-04", "0.5"),
        ("2024-01-04", "0.25"),
    ]
    rows = (["d", day, "ch4_factor", factor] for day, factor in factors)
    settings = make_sheet_rows(
        "GreenFeedSettings", 1, ["deviceid", "date", "parameter", "setting"], *rows
    )
    times = ["01 23:59", "02 00:00", "03 12:00", "04 00:00"]
    readings = [
        {
            "animal_id": 1,
            "device_id": "d",
            "ch4": 100.0,
            "measured_at": utc_timestamp(f"2024-01-{time}"),
        }
        for time in times
    ]
    actual = answer(
        "calibration_as_of",
        "row_id",
        "ch4_calibrated",
        gas_measurements=readings,
        sheet_rows=settings,
    )
    assert actual == [(1, None), (2, 150.0), (3, 150.0), (4, 25.0)]


def test_repeatability_of_two_animals_on_two_days(answer):
    readings = [
        {
            "sheet": FEEDER_SHEET,
            "animal_id": animal_id,
            "measured_at": utc_timestamp(f"2024-01-0{day}"),
            "ch4": ch4,
        }
        for animal_id, day, ch4 in [
            (1, 1, 80.0),
            (1, 1, 100.0),
            (1, 2, 110.0),
            (2, 1, 120.0),
            (2, 2, 140.0),
        ]
    ]
    # The per-animal means are 100 and 130, so the between-animal variance is (900 - 200) / 2.
    expected = (1, FEEDER_SHEET, 2, 4, 900, 200, 350 / 550)
    assert answer("emission_repeatability", gas_measurements=readings) == [
        pytest.approx(expected)
    ]


def test_daily_intake_takes_precedence_over_intraday_sum(answer):
    intakes = [
        ("PerDay", 1, 18.0),
        ("PerDay", 1, 20.0),
        ("Intraday", 1, 3.0),
        ("Intraday", 2, 4.0),
        ("Intraday", 2, 6.0),
    ]
    tables = {
        "intake_records": [
            {
                "sheet": f"Intake{granularity}",
                "animal_id": 1,
                "record_date": date(2024, 1, day),
                "dmi_kg": kg,
            }
            for granularity, day, kg in intakes
        ],
        "animals": [{"animal_id": 1, "treatment_group": "g"}],
        "trial_periods": [
            {"treatment_group": "g", "period_start": date(2024, 1, 1), "diet_code": "D"}
        ],
        "diet_entries": [
            {
                "sheet": NUTRIENT_SHEET,
                "diet_code": "D",
                "component": "CP",
                "amount": amount,
            }
            for amount in (9.0, 15.0, 0.0)
        ],
    }
    assert answer("nutrient_intake", "dmi_kg", "nutrient_kg", **tables) == [
        (10.0, 1.5),
        (20.0, 3.0),
    ]


def test_pooled_ratio_of_equally_precise_studies_is_geometric_mean(answer):
    treatment_arms = [
        (1, "control", 100),
        (1, "kelp", 50),
        (2, "control", 100),
        (2, "kelp", 128),
    ]
    records = [
        {
            "study_seq": study_seq,
            "animal_id": mean + sign,
            "treatment_group": treatment,
            "treatment": treatment,
        }
        | {
            "period_start": date(2024, 1, 1),
            "measured_at": utc_timestamp("2024-01-02"),
            "ch4": mean * (1 + sign / 10),
        }
        for study_seq, treatment, mean in treatment_arms
        for sign in (-1, 1)
    ]
    actual = answer(
        "treatment_meta_analysis",
        gas_measurements=records,
        animals=records,
        trial_periods=records,
    )
    # With two heterogeneous studies, the standard error is half the difference between their log ratios.
    assert actual == [pytest.approx(("kelp", 2, 0.8, 0.8, math.log(1.28 / 0.5) / 2))]
