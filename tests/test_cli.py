import pyarrow.parquet as pq
import pytest

from herdpool.cli import main
from herdpool.storage.versions import read_published
from herdpool.streaming.gate import checklist_status_table
from tests.support import make_arrow_table, collect_sorted, make_status_record
from tests.workbook_builder import build_workbook, make_checklist_sheet


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "checklist_gate: Decide for each agreed study" in capsys.readouterr().out


def test_run_validates_options_and_publishes_result(spark, data_dir, folder):
    main(
        [
            "run",
            "deadline_status",
            data_dir,
            "--as-of",
            "2020-01-01",
            "--output",
            folder,
        ]
    )
    states_df = (
        read_published(spark, f"{folder}/result", "rows")
        .select("deadline_state")
        .distinct()
    )
    assert set(collect_sorted(states_df)) - {("unknown",)} == {("open",)}
    with pytest.raises(SystemExit, match="takes no sheet"):
        main(["run", "deadline_status", data_dir, "--sheet", "Milk"])


def test_stream_processes_available_files(spark, tmp_path, folder):
    (tmp_path / "checklists").mkdir()
    pq.write_table(
        make_arrow_table("checklists", [make_status_record(1, 7, "2026-03-01")]),
        tmp_path / "checklists/a.parquet",
    )
    main(["stream", "checklist_gate", str(tmp_path), folder])
    assert collect_sorted(
        checklist_status_table(spark, folder).read(), "study_seq", "passed"
    ) == [(7, True)]


def test_pool_ingests_workbook_folder(spark, data_dir, tmp_path, folder):
    (tmp_path / "in").mkdir()
    content = build_workbook(
        {
            "Checklist": make_checklist_sheet(),
            "IntakePerDay": {1: ["Animal ID", "DMI (kg)"], 2: [7, 21.5]},
        }
    )
    (tmp_path / "in/001_A_1.xlsx").write_bytes(content)
    main(
        [
            "pool",
            str(tmp_path / "in"),
            data_dir,
            folder,
            "--gate-run-id",
            "g",
            "--ingest-run-id",
            "i",
        ]
    )
    assert collect_sorted(
        read_published(spark, folder, "intake_records.parquet"), "animal_id", "dmi_kg"
    ) == [(7, 21.5)]
