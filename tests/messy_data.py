"""Generate a small dataset far dirtier than real data: low-cardinality keys, many ties, and nulls wherever allowed.

All content, including the truncated and corrupted text, is synthetic test data.
"""

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from herdpool.sources.tables import SCHEMAS, table_path
from herdpool.template import (
    CHAMBER_SHEET,
    CHECKLIST_COLUMNS,
    FEEDER_SHEET,
    FINAL_STATUSES,
    NUTRIENT_SHEET,
    RECIPE_SHEETS,
    REVISION_TEMPLATE,
)
from tests.support import make_arrow_table, utc_timestamp

_LINEAGE = {
    "sequence": 1,
    "workbook_file": "1_B 2_1",
    "workbook_path": "/w",
    "gate_run_id": "g",
    "ingest_run_id": "i",
}
_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "=1+1",
    "<b>&amp;</b>",
    "_x0041_",
    "l1\r\nl2",
    "\x01\x1f",
    "牛 🐄",
    "007",
    "</td></tr>",
]
_CELLS = {
    "animalid": ["1", "2", " 3 ", "007", "-1", "1.0", "9" * 19, "١"],
    "date": [
        "2024-11-01",
        "2024-11-03",
        "2024-11-05 ",
        "2024-02-30",
        "2024-1-5",
        "2024-11-02\n",
    ],
    "weightkg": ["500", "510.5", "0", "1500", "1500.1", "1e3", "5,5", ".5"],
    "percent": ["60", "70.25", "100", "101", "-3", "60 %"],
    "nutrient": ["NDF", "aNDF", " NDF", "ndf"],
    "method": ["marker", "Marker ", "total"],
    "deviceid": ["d1", "d2", " d1", "D1"],
    "parameter": ["ch4_factor", "ch4_factor", "flow"],
    "setting": ["1.1", "0.9", "2", "2.1", "0", "x"],
    "filename": ["a.csv", " a.csv", "b.csv", "A.csv"],
    "extra": ["x"],
}
_BREED_LINES = [
    "\ufeffName,Long\xa0code,Short code,Annex",
    "Upland,UPL,UP,7.10",
    '"Upland, ""Red""",UPR,UR,-',
    "",
    "North Red,RRR,NO,",
    "South Red, RRR ,SO,",
    "Tälder,TAL,,",
    "Fen,FEN,-,-",
    "Fan,FAN,,",
    "Tal,XXX,,",
    "-,NON,,",
    "Twice,TW1,,",
    "Twice,TW1,,",
    ",,,",
]


class _RandomDataGenerator(Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, typical, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else typical

    def study(self) -> int:
        return self.pick(1, 1, 1, 2, 3, 4, 5, 6, 7, -8, 12345)

    def animal(self) -> int | None:
        return self.mostly(self.randrange(1, 9), None, -5, 2**60 + 1)

    def day(self) -> date | None:
        return self.mostly(
            date(2024, 10, 28) + timedelta(self.randrange(12)), None, date(2025, 1, 1)
        )

    def instant(self):
        """Return a random timestamp, usually near the end of DST and at 20-minute intervals to produce exact ties."""
        timestamp = utc_timestamp("2024-11-01 00:00") + timedelta(
            minutes=20 * self.randrange(400)
        )
        return self.mostly(
            timestamp,
            None,
            timestamp + timedelta(microseconds=1),
            utc_timestamp("1969-12-31 23:59:59.5"),
        )

    def measure(self, mean: float, upper: float) -> float | None:
        return self.mostly(
            round(self.gauss(mean, mean / 8), 1), None, 0.0, -999.0, upper, upper + 0.1
        )

    def repeated(self, records: list) -> list:
        return self.sample(records + records[::4], len(records) + len(records[::4]))


def write_messy_folder(folder: Path, seed: int = 0) -> str:
    """Write all tables into the folder and return its path."""
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_submissions(rng),
        "sheet_rows": _generate_sheet_rows(rng),
        "share_responses": _generate_responses(rng),
    }
    tables["breed_lines"] = [
        {"line_no": 3 + 2 * n, "line_text": text} for n, text in enumerate(_BREED_LINES)
    ][::-1]
    for name, records in _generate_pooled_tables(rng).items():
        records_with_ids = [
            {"row_id": 7 * n - 50, "study_seq": rng.study(), **_LINEAGE, **r}
            for n, r in enumerate(records)
        ]
        tables[name] = rng.repeated(records_with_ids)
    # Studies without gas measurements pass every validation rule, so the release is not empty.
    tables["animals"] += [
        {"row_id": 9000 + seq, "study_seq": seq, **_LINEAGE}
        for seq in [*range(8, 33)] * 2
    ]
    return write_folder(folder, tables)


def write_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a data folder, creating empty tables for any missing from ``tables``."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def _generate_submissions(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    emails = [None, "", " ", "dm@lab.example", " DM@lab.example ", "other@lab.example"]
    studies = [
        {
            "study_seq": seq,
            "lab": rng.mostly(rng.pick("Lab_é", "B 2"), "", "a/b", "lab_é", "50%[x]"),
            "study_no": rng.mostly(1, None, -1, 0),
            "agreed_order": rng.pick(None, 1, 2, 2, 3, -40000, 70000),
            "data_manager": rng.choice(emails),
            "links_received": rng.mostly(
                date(2026, 4, 29) + timedelta(rng.randrange(5)), None
            ),
        }
        for seq in [-8, *range(1, 7), *range(8, 30), 12345]
    ]
    workbooks = [
        {
            "workbook_id": workbook_id,
            "file_name": f"{rng.randrange(35):03d}_{rng.pick('Lab_é', 'B 2', '')}_{rng.pick('1', '01', '2')}"
            + rng.mostly(".xlsx", "", ".XLSX", ".xlsx\n"),
            "folder": "/in",
            "copy_kind": rng.mostly("shared", "Shared", "emailed"),
            "shared_with": rng.mostly(rng.choices(emails, k=rng.randrange(4)), None),
            "modified_at": utc_timestamp("2026-03-01"),
        }
        for workbook_id in range(60)
    ]
    checklist_entries = [
        {
            "entry_id": entry_id,
            "study_seq": rng.pick(rng.study(), rng.randrange(33)),
            "saved_at": utc_timestamp("2026-05-29")
            + timedelta(hours=12 * rng.randrange(10)),
            "row_label": rng.mostly("Status", "Notes", "status"),
            **{sheet: rng.choice(FINAL_STATUSES) for sheet in CHECKLIST_COLUMNS},
            rng.choice(CHECKLIST_COLUMNS): rng.mostly(
                "Completed", None, "", "completed", "Completed "
            ),
        }
        for entry_id in range(150)
    ]
    return {
        "studies": studies,
        "workbooks": workbooks,
        "checklists": rng.repeated(checklist_entries),
    }


def _generate_sheet_rows(rng: _RandomDataGenerator) -> list[dict]:
    records = []
    layouts = {**REVISION_TEMPLATE, "Scratch": REVISION_TEMPLATE["BodyWeight"]}
    for study in range(1, 10):
        for revision in rng.sample([-1, 1, 2, 5, 40000], rng.randint(1, 3)):
            for sheet in rng.sample(list(layouts), rng.randint(1, 6)):
                headers = [column.header for column in layouts[sheet]]
                headers = rng.mostly(
                    headers,
                    headers[1:],
                    headers + headers[:1],
                    ["extra", *headers[::-1]],
                )
                rows = {
                    1: [
                        rng.mostly(name, f" {name.upper()}_(é)", None)
                        for name in headers
                    ]
                }
                for row_no in rng.sample(range(2, 30), rng.randrange(14)):
                    cells = [
                        rng.mostly(
                            rng.choice(_CELLS[name][:3]), None, " ", *_CELLS[name]
                        )
                        for name in headers
                    ]
                    rows[row_no] = rng.mostly(cells, cells[:-1], [], [" ", None])
                keys = {
                    "study_seq": study,
                    "revision": revision,
                    "saved_at": utc_timestamp("2026-05-01"),
                    "sheet": sheet,
                }
                first_row_no = rng.mostly(1, 2)
                records += [
                    {**keys, "row_no": n, "cells": cells}
                    for n, cells in rows.items()
                    if n >= first_row_no
                ]
    return rng.repeated(records)


def _generate_responses(rng: _RandomDataGenerator) -> list[dict]:
    def to_messy_json(value: object) -> str:
        text = json.dumps(value)
        return rng.mostly(
            text,
            text[:-1],
            text + "x",
            f" {text} ",
            text.replace('"', "'"),
            "[]",
            "null",
            "7",
            "",
        )

    def generate_page() -> str:
        names = ["a b", "a_b", "A_b", "é", "牛", "🐄", "", None]
        items = [
            {"share": rng.mostly("s", None), "schema": "x", "name": name}
            for name in rng.choices(names, k=3)
        ]
        return to_messy_json(
            {
                "items": rng.mostly(items, None, []),
                "nextPageToken": rng.pick(None, "", "t1", "t2", "t3"),
            }
        )

    def generate_manifest() -> str:
        fields = [
            {"name": rng.pick("a", "b", "B"), "type": rng.pick("long", "string")}
            for _ in range(3)
        ]
        lines = [
            {"protocol": {}},
            {
                "metaData": {
                    "schemaString": to_messy_json(
                        {"fields": rng.mostly(fields, [], None)}
                    )
                }
            },
        ]
        for _ in range(rng.randrange(4)):
            file = {
                "url": rng.mostly("u", "", None),
                "id": rng.pick("f", "g", None),
                "size": rng.pick(None, 3, 2**40),
            }
            lines.append(rng.mostly({"file": file}, {"end": {}}))
        return "".join(
            to_messy_json(line) + rng.pick("\n", "\r\n", "\n\r\n")
            for line in rng.mostly(lines, lines[:1])
        )

    records = []
    for index in range(400):
        pull = rng.randrange(14)
        kind = rng.pick("shares", "all-tables", "query", "query")
        records.append(
            {
                "response_id": 700 * index - 9000,
                "pull_id": 5000 * pull,
                "recipient_id": pull % 3,
                "fetched_at": utc_timestamp("2026-04-01"),
                "request_kind": kind,
                "share_name": rng.mostly("s", None, ""),
                "schema_name": "x",
                "table_name": rng.pick("a b", "é", None),
                "page_token": rng.pick(None, "", "t1", "t2", "t3"),
                "body": rng.mostly(
                    generate_manifest() if kind == "query" else generate_page(), None
                ),
            }
        )
    return records


def _generate_pooled_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_group() -> str | None:
        return rng.mostly(rng.pick("A", "B"), None, "a", "")

    def generate_tag() -> str | None:
        return rng.mostly(
            f"{rng.pick('t', ' T')}{rng.randrange(120)}", None, "", "lost"
        )

    breeds = [
        "Upland",
        " upl ",
        "so",
        "RRR",
        "TÄLDER",
        "Talder",
        "tal",
        "Fin",
        "non",
        "twice",
        "-",
        "",
        None,
        "Uplnad",
        "x",
    ]
    recipes = ["D1", "D2", "MIX", "PEL", "X1", "X2", "X3", "X4"]
    record_factories = {
        ("animals", 130): lambda: {
            "animal_id": rng.animal(),
            "ear_tag": generate_tag(),
            "rfid": generate_tag(),
            "sex": rng.mostly("F", "f", None),
            "breed": rng.choice(breeds),
            "birth_date": rng.mostly(
                rng.day(), date(1900, 2, 28), date(1900, 3, 1), date(9999, 12, 31)
            ),
            "treatment_group": generate_group(),
            "remarks": rng.choice(_TEXTS),
        },
        ("trial_periods", 150): lambda: {
            "treatment_group": generate_group(),
            "period_start": rng.day(),
            "period_end": rng.day(),
            "treatment": rng.mostly(
                rng.pick("control", " Control", "kelp", "oil"), None, " "
            ),
            "diet_code": rng.choice(recipes),
        },
        ("diet_entries", 700): lambda: {
            "sheet": rng.pick(*RECIPE_SHEETS, NUTRIENT_SHEET, NUTRIENT_SHEET),
            "diet_code": rng.mostly(rng.choice(recipes), None),
            "component": rng.mostly(
                rng.pick("CP", "EE", "starch", "aNDFom", "ADF", "adf"), None, *recipes
            ),
            "amount": rng.mostly(rng.measure(12, 100), 1.0, 99.0),
        },
        ("intake_records", 1200): lambda: {
            "sheet": rng.pick("IntakePerDay", "IntakeIntraday"),
            "animal_id": rng.animal(),
            "record_date": rng.day(),
            "fed_at": rng.instant(),
            "dmi_kg": rng.measure(3, 50),
        },
        ("production_records", 700): lambda: {
            "sheet": rng.pick("Milk", "BodyWeight"),
            "animal_id": rng.animal(),
            "record_date": rng.day(),
            "milk_kg": rng.measure(30, 100),
            **{
                name: rng.measure(4, 15)
                for name in ("fat_pct", "protein_pct", "lactose_pct")
            },
            "weight_kg": rng.pick(500.0, rng.measure(500, 1500)),
        },
        ("gas_measurements", 3000): lambda: {
            "sheet": rng.pick(FEEDER_SHEET, FEEDER_SHEET, CHAMBER_SHEET),
            "animal_id": rng.animal(),
            "device_id": rng.mostly(rng.pick("d1", "d2"), None, " d1"),
            "measured_at": rng.instant(),
            "duration_s": rng.mostly(rng.randrange(400), None),
            "ch4": rng.measure(300, 1500),
            "co2": rng.pick(9000.0, -0.0, rng.measure(9000, 30000)),
            "reviewer_ok": rng.pick(None, True, False),
            "source_file": rng.pick(None, " ", "a.csv ", "c.csv"),
            "uploaded_at": utc_timestamp("2024-11-15")
            + timedelta(days=rng.pick(0, 2, 60)),
        },
    }
    return {
        name: [factory() for _ in range(count)]
        for (name, count), factory in record_factories.items()
    }
