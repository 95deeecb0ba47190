"""Test the pipeline from XLSX files through pooled tables to the export. Corrupt files used here are synthetic."""

import io
import re
import zipfile
from datetime import date, timedelta
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest
from herdpool.plans.issue import issue_workbooks
from herdpool.plans.quality import read_study_feedback
from herdpool.plans.release import process_submissions
from herdpool.queries import submissions
from herdpool.storage.versions import read_published
from herdpool.template import CHECKLIST_COLUMNS, FINAL_STATUSES, WORKBOOK_TEMPLATE
from tests.support import utc_timestamp, collect_sorted, table
from tests.workbook_builder import build_workbook, make_checklist_sheet

WEIGHT_COLUMNS = WORKBOOK_TEMPLATE["BodyWeight"]
ANIMALS_SHEET = {
    1: ["Animal ID", "Sex", "Breed", "Birth date"],
    2: [1, "F", "Fen", "2020-01-01"],
}
MILK_SHEET = {
    1: ["animal_id", "date", "milk kg", "fat pct", "protein pct", "lactose pct"],
    4: [1, 45292, 30.1, 4, 3.3, 4.8],
}


def make_workbooks_df(spark, *files: dict):
    records = [
        {"workbook_id": workbook_id, **file}
        for workbook_id, file in enumerate(files, start=1)
    ]
    return table(
        spark,
        "workbooks",
        records,
        folder="/in",
        copy_kind="shared",
        modified_at=utc_timestamp("2026-03-01"),
    )


def test_only_verified_studies_are_exported(spark, folder):
    milk_sheets = [
        MILK_SHEET,
        {**MILK_SHEET, 5: [2, 45292, 30, 4, 3, 5]},
        {**MILK_SHEET, 5: [1, 45293, 30]},
    ]
    contents = (
        build_workbook(
            {
                "Checklist": make_checklist_sheet(),
                "AnimalCharacteristics": ANIMALS_SHEET,
                "Milk": m,
            }
        )
        for m in milk_sheets
    )
    workbooks = make_workbooks_df(
        spark,
        *(
            {"file_name": f"{n}_A_1", "file_bytes": content}
            for n, content in enumerate(contents, 1)
        ),
    )
    studies = table(spark, "studies", [{"study_seq": n} for n in (1, 2, 3)], lab="A")
    for _ in range(2):
        exports = {
            export.stem: collect_sorted(export.read(spark))
            for export in process_submissions(workbooks, studies, "g", "i", folder)
        }
        assert exports == {
            "pool__main__AnimalCharacteristics": [
                (1, 2, 1, "F", "Fen", date(2020, 1, 1))
            ],
            "pool__main__Milk": [(1, 4, 1, date(2024, 1, 1), 30.1, 4.0, 3.3, 4.8)],
            "pool__main__BodyWeight": [],
        }
    for study_seq, rule in ((2, "milk_animal_known"), (3, "milk_complete")):
        feedback = read_study_feedback(spark, f"{folder}/quality", study_seq)
        assert collect_sorted(feedback.filter("n_failed > 0")) == [
            (study_seq, rule, 2, 1)
        ]


def reference_parse_sheets(content: bytes | None) -> dict[str, dict[int, dict]] | None:
    """Parse data rows into ``{sheet: {row number: {header: value}}}``, pairing numeric values with the date epoch."""

    def find_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type or not raw_value:
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else ValueError() if cell_type == "e" else get_text(cell, "t")
            )
        return float(raw_value), epoch

    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    sheets = {}
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    epoch = (
        date(1904, 1, 1)
        if b'date1904="1"' in archive.read("xl/workbook.xml")
        else date(1899, 12, 30)
    )
    part_paths = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    for sheet in find_elements("workbook.xml", "sheet"):
        grid = {}
        for cell in find_elements(part_paths[sheet.getAttribute("r:id")], "c"):
            address = cell.getAttribute("r")
            grid.setdefault(int(address[1:]), {})[address[0]] = parse_cell(cell)
        header = {
            re.sub("[^a-z0-9]", "", name.lower()): letter
            for letter, name in reversed(grid.pop(1, {}).items())
        }
        sheets[sheet.getAttribute("name")] = {
            row_no: {name: cells.get(letter, "") for name, letter in header.items()}
            for row_no, cells in grid.items()
            if any(
                not isinstance(cell, str) or cell.strip(" ") for cell in cells.values()
            )
        }
    return sheets


def reference_parse_value(column_type: str, cell: object) -> object:
    if isinstance(cell, tuple):
        number, epoch = cell
        id_value = int(number) if number >= 0 and number.is_integer() else None
        return {
            "id": id_value,
            "number": number,
            "date": epoch + timedelta(int(number)),
        }[column_type]
    pattern, convert = {
        "text": (".+", str),
        "id": ("[0-9]{1,18}", int),
        "number": (r"-?[0-9]+(\.[0-9]+)?", float),
        "date": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", date.fromisoformat),
    }[column_type]
    try:
        return convert(re.fullmatch(pattern, cell.strip(" "))[0])
    except (AttributeError, TypeError, ValueError):
        return None


def reference_parse_rows(sheets: dict, sheet: str) -> dict[int, tuple]:
    return {
        row_no: tuple(
            reference_parse_value(column.kind, cells.get(column.header))
            for column in WORKBOOK_TEMPLATE[sheet]
        )
        for row_no, cells in sheets.get(sheet, {}).items()
    }


@pytest.fixture(scope="module")
def opened(data_dir) -> list[dict]:
    files = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    return [
        {**file, "sheets": reference_parse_sheets(file["file_bytes"])} for file in files
    ]


@pytest.fixture(scope="module")
def admitted(data_dir, opened) -> dict[int, dict]:
    registered_studies = pq.read_table(f"{data_dir}/studies.parquet")[
        "study_seq"
    ].to_pylist()
    latest_by_study = {}
    for file in sorted(
        opened, key=lambda file: (file["modified_at"], file["workbook_id"])
    ):
        name_match = re.fullmatch(
            r"([0-9]{1,18})_.+_[0-9]{1,9}(\.xlsx)?", file["file_name"]
        )
        if (
            name_match
            and file["copy_kind"] == "shared"
            and int(name_match[1]) in registered_studies
        ):
            latest_by_study[int(name_match[1])] = {
                **file,
                "status": (file["sheets"] or {}).get("Checklist", {}).get(2, {}),
            }
    return {
        study_seq: file
        for study_seq, file in latest_by_study.items()
        if all(
            file["status"].get(sheet) in FINAL_STATUSES for sheet in CHECKLIST_COLUMNS
        )
    }


def test_read_workbooks_matches_reference_parser(spark, data_dir, opened):
    expected = [
        (file["workbook_id"], 0, False, *[None] * 6)
        for file in opened
        if file["sheets"] is None
    ]
    for file in opened:
        expected += [
            (file["workbook_id"], row_no, True, *row)
            for row_no, row in reference_parse_rows(
                file["sheets"] or {}, "Milk"
            ).items()
        ]
    assert collect_sorted(submissions.read_workbooks(spark, data_dir)) == sorted(
        expected
    )


def test_workbook_ingest_matches_reference_parser(spark, data_dir, admitted):
    expected = []
    for study_seq, file in admitted.items():
        for sheet in WORKBOOK_TEMPLATE:
            if rows := reference_parse_rows(file["sheets"], sheet).values():
                counts = (
                    len(rows),
                    len({row[0] for row in rows} - {None}),
                    sum(len(r) - r.count(None) for r in rows),
                )
                expected.append(
                    (study_seq, sheet, f"{file['folder']}/{file['file_name']}", *counts)
                )
    assert collect_sorted(submissions.workbook_ingest(spark, data_dir)) == sorted(
        expected
    )


def test_submission_to_export_matches_reference_parser(spark, data_dir, admitted):
    expected = []
    for study_seq, file in admitted.items():
        sheets = {
            sheet: reference_parse_rows(file["sheets"], sheet)
            for sheet in WORKBOOK_TEMPLATE
        }
        animal_ids = {row[0] for row in sheets["AnimalCharacteristics"].values()}
        if all(
            None not in row and row[0] in animal_ids
            for rows in sheets.values()
            for row in rows.values()
        ):
            expected += [
                (study_seq, row_no, *row) for row_no, row in sheets["Milk"].items()
            ]
    assert expected and collect_sorted(
        submissions.submission_to_export(spark, data_dir)
    ) == sorted(expected)
