"""End-to-end tests from workbook ingestion to reports. All workbooks, including corrupt ones, are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from herdpool.plans.copies import audit_offline_copies
from herdpool.plans.issue import issue_workbooks
from herdpool.plans.pooling import pool_workbooks
from herdpool.plans.reports import read_contributor_reports, write_contributor_reports
from herdpool.sources.tables import POOLED_TABLES, read_table
from herdpool.storage.versions import current_path
from herdpool.template import FEEDER_SHEET
from tests.support import utc_timestamp, collect_sorted, table
from tests.workbook_builder import RawCell, build_workbook, make_checklist_sheet

GAS_HEADER = [
    "CH4",
    "Animal ID",
    "Measured at",
    "Duration (s)",
    "Reviewer OK",
    "File time",
]


@pytest.mark.parametrize("lab", ["é" * 125, "a\0b"])
def test_issue_workbooks_raises_on_invalid_file_name(spark, folder, lab):
    studies = table(
        spark,
        "studies",
        [{"study_seq": 1, "lab": "A"}, {"study_seq": 42, "lab": lab}],
        study_no=1,
    )
    with pytest.raises(ValueError, match="study 42"):
        issue_workbooks(studies, folder)
    assert not Path(folder).exists()


def test_pooling_ingests_all_parts_of_latest_workbook_or_none(spark, tmp_path, folder):
    valid_row = [300.5, 7, 45292.25, 120, RawCell('t="b"><v>1</v>'), "2024-11-03 01:30"]
    malformed_row = ["1,5", 8, "2024-01-02 00:00:00", 1.5]
    first_part = build_workbook(
        {
            "Checklist": make_checklist_sheet(),
            FEEDER_SHEET: {1: GAS_HEADER, 2: valid_row},
        }
    )
    files = {
        "001_Old_1.xlsx": first_part,
        "001_A_1.xlsx": first_part,
        "001_A_1.part2.xlsx": build_workbook(
            {FEEDER_SHEET: {1: GAS_HEADER, 3: malformed_row}}
        ),
        "002_A_2.xlsx": first_part,
        "002_A_2.part2.xlsx": first_part[:-30],
        "003_A_3.xlsx": first_part,
        "003_A_3.part3.xlsx": first_part,
        "004_A_4.xlsx": build_workbook(
            {"Checklist": make_checklist_sheet(Milk="Completed ")}
        ),
        "009_A_9.xlsx": first_part,
        "notes.xlsx": first_part,
    }
    (tmp_path / "in").mkdir()
    for mtime, (name, content) in enumerate(files.items(), start=1):
        (tmp_path / "in" / name).write_bytes(content)
        os.utime(tmp_path / "in" / name, (mtime, mtime))
    studies = table(spark, "studies", [{"study_seq": n} for n in (1, 2, 3, 4)])
    first_run, second_run = (
        pool_workbooks(spark, str(tmp_path / "in"), studies, "g", "i", folder)
        for _ in range(2)
    )

    assert collect_sorted(
        second_run["workbooks"], "workbook_file", "outcome", "reason"
    ) == [
        ("001_A_1.part2.xlsx", "admitted", None),
        ("001_A_1.xlsx", "admitted", None),
        ("001_Old_1.xlsx", "rejected", "superseded"),
        ("002_A_2.part2.xlsx", "unreadable", "BadZipFile: File is not a zip file"),
        ("002_A_2.xlsx", "held", "part_unreadable"),
        ("003_A_3.part3.xlsx", "held", "part_missing"),
        ("003_A_3.xlsx", "held", "part_missing"),
        ("004_A_4.xlsx", "held", "checklist_open"),
        ("009_A_9.xlsx", "rejected", "not_on_roster"),
        ("notes.xlsx", "rejected", "malformed_name"),
    ]
    assert all(
        second_run[name].dtypes == table(spark, name, []).dtypes
        for name in POOLED_TABLES
    )
    gas = read_table(spark, current_path(spark, folder), "gas_measurements")
    assert collect_sorted(gas) == collect_sorted(first_run["gas_measurements"])
    columns = [
        "row_id",
        "ch4",
        "animal_id",
        "measured_at",
        "duration_s",
        "reviewer_ok",
        "file_time",
        "workbook_file",
    ]
    assert [row[1:] for row in collect_sorted(gas, *columns)] == [
        (
            300.5,
            7,
            utc_timestamp("2024-01-01 06:00"),
            120,
            True,
            datetime(2024, 11, 3, 1, 30),
            "001_A_1.xlsx",
        ),
        (None, 8, utc_timestamp("2024-01-02"), None, None, None, "001_A_1.part2.xlsx"),
    ]
    quarantined = collect_sorted(
        second_run["invalid_cells"], "row_no", "column_name", "raw_text"
    )
    assert quarantined == [(3, "ch4", "1,5"), (3, "durations", "1.5")]


def test_offline_copy_audit_matches_rows_to_shared_workbook_by_typed_values(
    spark, folder
):
    shared_workbook = build_workbook(
        {
            "BodyWeight": {
                1: ["date", "animalid", "weightkg"],
                2: [45292, 1, 500],
                3: [None, 2],
            }
        }
    )
    rows = {
        1: ["Animal ID", "Date", "Weight (kg)"],
        2: [2, "?"],
        3: [" 1", "2024-01-01", "500.0"],
        5: [3],
        6: [3],
    }
    offline_copy = build_workbook({"BodyWeight": rows})
    files = [
        (1, "shared", offline_copy),
        (1, "shared", shared_workbook),
        (1, "emailed", offline_copy),
        (1, "downloaded", shared_workbook),
        (1, "emailed", None),
        (2, "emailed", offline_copy),
        (3, "shared", b"no workbook"),
        (3, "downloaded", offline_copy),
    ]
    records = [
        {
            "workbook_id": workbook_id,
            "file_name": f"{study}_A_1.xlsx",
            "copy_kind": kind,
            "file_bytes": content,
        }
        for workbook_id, (study, kind, content) in enumerate(files, start=1)
    ]
    outputs = audit_offline_copies(
        table(spark, "workbooks", records, modified_at=utc_timestamp("2026-03-01")),
        folder,
    )
    assert collect_sorted(
        outputs["audit"].filter("sheet = 'BodyWeight'").drop("sheet")
    ) == [
        (3, 1, 2, 4, 2, "unpasted"),
        (4, 1, 2, 2, 0, "ok"),
        (5, 1, 2, None, None, "copy_unreadable"),
        (6, 2, None, 4, 4, "no_official"),
        (8, 3, 7, 4, 4, "official_unreadable"),
    ]
    assert collect_sorted(
        outputs["audit"].filter("workbook_id = 3 AND sheet = 'Milk'")
    ) == [(3, "Milk", 1, 2, 0, 0, "ok")]
    assert collect_sorted(
        outputs["unpasted_rows"].filter("workbook_id = 3"), "row_no", "animal_id"
    ) == [(5, 3), (6, 3)]
