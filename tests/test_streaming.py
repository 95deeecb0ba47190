"""Streaming job tests. Each ``deliver`` call starts a new run, so every step also tests checkpoint recovery."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from herdpool.operators import skew
from herdpool.operators.checklist import split_by_admission
from herdpool.session import settings
from herdpool.streaming import devices, feeding, gate, mirrors
from herdpool.streaming.runtime import (
    AVAILABLE_NOW,
    await_all,
    read_parquet_stream,
    start_merge_stream,
)
from herdpool.streaming.tables import AppendTable, KeyedTable
from herdpool.template import FEEDER_SHEET
from tests.support import (
    SMALL_CLUSTER_CONF,
    make_arrow_table,
    utc_timestamp,
    make_df,
    collect_sorted,
    make_status_record,
)


@pytest.fixture
def deliver(spark, tmp_path, folder):
    def write_and_run(start_job, **tables):
        for name, records in tables.items():
            source_dir = tmp_path / name
            source_dir.mkdir(exist_ok=True)
            if records:
                pq.write_table(
                    make_arrow_table(name, records, study_seq=1),
                    source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
                )
        await_all(
            start_job(
                *(
                    read_parquet_stream(spark, str(tmp_path / name), name)
                    for name in tables
                ),
                folder,
            )
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield write_and_run


def make_reading(row_id: int, day_time: str, **overrides) -> dict:
    defaults = {
        "sheet": FEEDER_SHEET,
        "animal_id": 1,
        "device_id": "d",
        "ch4": 300.0,
        "uploaded_at": utc_timestamp("2024-01-15"),
    }
    return {
        "row_id": row_id,
        "measured_at": utc_timestamp(f"2024-01-{day_time}"),
        **defaults,
        **overrides,
    }


def make_visit(row_id: int, day_time: str) -> dict:
    return {
        "row_id": row_id,
        "sheet": "IntakeIntraday",
        "animal_id": 1,
        "fed_at": utc_timestamp(f"2024-01-{day_time}"),
        "dmi_kg": 1.0,
    }


def crash_after(patch: pytest.MonkeyPatch, table_class: type, method_name: str) -> None:
    """Patch a write method to raise after a successful write, so that Spark replays the batch."""
    original_write = getattr(table_class, method_name)

    def write_and_crash(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("made-up power cut")

    patch.setattr(table_class, method_name, write_and_crash)


def test_keyed_table_merge_is_idempotent_across_snapshots(spark, folder):
    table = KeyedTable(spark, folder, "value int, key int", ["key"], snapshot_every=3)
    expected = {}
    assert collect_sorted(table.read()) == []
    for batch_id in range(8):
        expected_before = dict(expected)
        expected.pop(batch_id % 3, None)
        expected[batch_id % 5] = batch_id
        for value in (batch_id, -1):
            table.merge(
                batch_id,
                make_df(spark, table.schema, [(value, batch_id % 5)]),
                make_df(spark, "key int", [(batch_id % 3,)]),
            )
        assert dict(collect_sorted(table.read(), "key", "value")) == expected
        assert (
            dict(collect_sorted(table.read(before=batch_id), "key", "value"))
            == expected_before
        )
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3
    required_files = table.read().inputFiles() + table.read(before=7).inputFiles()
    assert table.superseded() and not any(
        old_path in path for old_path in table.superseded() for path in required_files
    )
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        table.merge(0, table.read())


def test_checklist_gate_ignores_older_saves_and_applies_newer_ones(
    spark, folder, deliver
):
    deliver(
        gate.start_checklist_gate, checklists=[make_status_record(2, 1, "2026-03-02")]
    )
    deliver(
        gate.start_checklist_gate,
        checklists=[make_status_record(3, 1, "2026-03-01", milk=None)],
    )
    assert collect_sorted(gate.checklist_status_table(spark, folder).read()) == [
        (1, 2, utc_timestamp("2026-03-02"), 0, True)
    ]
    reopened = [
        make_status_record(4, 1, "2026-03-02", milk=""),
        make_status_record(5, 1, "2026-03-09", row_label="Notes"),
    ]
    deliver(gate.start_checklist_gate, checklists=reopened)
    assert collect_sorted(gate.checklist_status_table(spark, folder).read()) == [
        (1, 4, utc_timestamp("2026-03-02"), 1, False)
    ]


def test_pending_rows_are_released_exactly_once_on_batch_replay(spark, folder, deliver):
    start_job = gate.start_gated_admission
    initial_readings = [
        make_reading(1, "01"),
        make_reading(1, "01"),
        make_reading(2, "01", study_seq=2),
    ]
    deliver(
        start_job,
        gas_measurements=initial_readings,
        checklists=[make_status_record(1, 1, "2026-03-01", milk=None)],
    )
    assert collect_sorted(gate.read_admission_status(spark, folder)) == [
        (1, 0, 1, None),
        (2, 0, 1, None),
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        crash_after(patch, AppendTable, "append")
        deliver(
            start_job,
            gas_measurements=[make_reading(3, "02")],
            checklists=[make_status_record(2, 1, "2026-03-05")],
        )
    later_saves = [
        make_status_record(3, 1, "2026-03-09", milk=None),
        make_status_record(4, 1, "2026-03-03"),
    ]
    deliver(
        start_job,
        gas_measurements=[*initial_readings, make_reading(4, "03")],
        checklists=later_saves,
    )
    assert collect_sorted(gate.read_admission_status(spark, folder)) == [
        (1, 3, 0, utc_timestamp("2026-03-03")),
        (2, 0, 1, None),
    ]
    assert collect_sorted(
        gate.released_measurements_table(spark, folder).read(), "row_id", "device_id"
    ) == [(1, "d"), (3, "d"), (4, "d")]


def test_higher_revision_replaces_all_study_rows(spark, folder, deliver):
    def make_row(revision, sheet, row_no):
        return {
            "revision": revision,
            "sheet": sheet,
            "row_no": row_no,
            "cells": [None, f"r{revision}"],
        }

    deliver(
        mirrors.start_revision_upsert,
        sheet_rows=[make_row(1, "A", 1), make_row(1, "A", 2), make_row(1, "B", 1)],
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        crash_after(patch, KeyedTable, "merge")
        deliver(mirrors.start_revision_upsert, sheet_rows=[make_row(3, "A", 1)] * 2)
    deliver(
        mirrors.start_revision_upsert,
        sheet_rows=[make_row(2, "C", 1), make_row(3, "A", 5), make_row(3, "A", 1)],
    )
    assert collect_sorted(mirrors.current_rows_table(spark, folder).read()) == [
        (1, "A", n, 3, [None, "r3"]) for n in (1, 5)
    ]


def test_mirror_reads_only_new_files_and_deduplicates(spark, tmp_path, folder, deliver):
    deliver(mirrors.start_share_mirror, intake_records=[make_visit(1, "01 03:00")])
    (tmp_path / "intake_records" / "0.parquet").write_bytes(
        b"made-up damage that a second reading would trip over"
    )
    deliver(
        mirrors.start_share_mirror,
        intake_records=[make_visit(1, "01 03:00"), {"row_id": 2}],
    )
    mirror_df = mirrors.read_mirror(spark, folder)
    assert "workbook_file" not in mirror_df.columns
    assert collect_sorted(mirror_df, "row_id", "fed_at") == [
        (1, datetime(2024, 1, 1, 3)),
        (2, None),
    ]


def test_new_file_with_old_modification_time_is_ingested(
    spark, tmp_path, folder, deliver
):
    deliver(mirrors.start_share_mirror, intake_records=[make_visit(1, "01")])
    pq.write_table(
        make_arrow_table("intake_records", [make_visit(2, "01")]),
        tmp_path / "intake_records" / "old.parquet",
    )
    os.utime(tmp_path / "intake_records" / "old.parquet", (1e9, 1e9))
    deliver(mirrors.start_share_mirror, intake_records=[])
    assert collect_sorted(mirrors.read_mirror(spark, folder), "row_id") == [(1,), (2,)]


def test_late_rows_update_device_stats_for_their_event_date(spark, folder, deliver):
    deliver(
        devices.start_device_quality,
        gas_measurements=[make_reading(1, "01"), make_reading(2, "01", device_id=None)],
    )
    late_readings = [
        make_reading(1, "01"),
        make_reading(
            3,
            "01 23:59",
            ch4=0.0,
            animal_id=None,
            uploaded_at=utc_timestamp("2025-01-01"),
        ),
    ]
    deliver(devices.start_device_quality, gas_measurements=late_readings)
    assert collect_sorted(devices.device_daily_stats_table(spark, folder).read()) == [
        (1, "d", date(2024, 1, 1), 2, 1, 1, 1, 300.0)
    ]
    assert collect_sorted(devices.read_quarantine(spark, folder), "row_id") == [(2,)]


def test_late_row_splits_or_removes_reporting_gap(spark, folder, deliver):
    def collect_gaps():
        return [
            (start.day, end.day, seconds / 3600)
            for *_, start, end, seconds in collect_sorted(
                devices.read_reporting_gaps(spark, folder)
            )
        ]

    deliver(
        devices.start_device_silence,
        gas_measurements=[make_reading(1, "01"), make_reading(2, "04")],
    )
    assert collect_gaps() == [(1, 4, 72)]
    deliver(devices.start_device_silence, gas_measurements=[make_reading(3, "02")])
    assert collect_gaps() == [(1, 2, 24), (2, 4, 48)]
    deliver(
        devices.start_device_silence, gas_measurements=[make_reading(4, "01 12:00")]
    )
    assert collect_gaps() == [(2, 4, 48)]


def test_late_visit_merges_two_meal_sessions_and_is_counted_once(
    spark, folder, deliver
):
    deliver(
        feeding.start_meal_sessions,
        intake_records=[make_visit(1, "01 23:40"), make_visit(2, "02 00:20")],
    )
    assert feeding.meals_table(spark, folder).read().count() == 2
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        crash_after(patch, KeyedTable, "replace")
        deliver(feeding.start_meal_sessions, intake_records=[make_visit(3, "02 00:00")])
    deliver(
        feeding.start_meal_sessions,
        intake_records=[make_visit(1, "01 23:40"), make_visit(4, "02 00:40:00.000001")],
    )
    assert collect_sorted(
        feeding.meals_table(spark, folder).read(),
        "meal_start",
        "meal_end",
        "n_visits",
        "dmi_kg",
    ) == [
        (utc_timestamp("2024-01-01 23:40"), utc_timestamp("2024-01-02 00:20"), 3, 3.0),
        (
            utc_timestamp("2024-01-02 00:40:00.000001"),
            utc_timestamp("2024-01-02 00:40:00.000001"),
            1,
            1.0,
        ),
    ]


def test_reading_feed_pairs_are_emitted_once_regardless_of_arrival_order(
    spark, folder, deliver
):
    start_job = feeding.start_reading_feed_pairs
    deliver(
        start_job,
        gas_measurements=[make_reading(1, "01 04:00")],
        intake_records=[make_visit(9, "20 00:00")],
    )
    assert collect_sorted(feeding.read_pairs(spark, folder)) == []
    visits = [
        make_visit(1, "01 00:59:59.999999"),
        make_visit(2, "01 01:00"),
        make_visit(3, "01 04:00"),
        make_visit(4, "01 04:00:00.000001"),
    ]
    deliver(
        start_job,
        gas_measurements=[
            make_reading(1, "01 04:00"),
            make_reading(2, "20 00:00:01.9"),
        ],
        intake_records=visits,
    )
    assert collect_sorted(
        feeding.read_pairs(spark, folder), "gas_row_id", "intake_row_id", "lag_seconds"
    ) == [
        (1, 2, 10800),
        (1, 3, 0),
        (2, 9, 1),
    ]


def test_batch_merges_only_meals_on_affected_days(spark, folder, deliver):
    deliver(
        feeding.start_meal_sessions,
        intake_records=[make_visit(day, f"{day:02d} 12:00") for day in range(1, 10)],
    )
    original_replace = KeyedTable.replace
    replaced_meals = []

    def spy_replace(table, batch_id, old_df, new_df):
        replaced_meals.extend(collect_sorted(old_df, "meal_start"))
        original_replace(table, batch_id, old_df, new_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "replace", spy_replace)
        deliver(
            feeding.start_meal_sessions,
            intake_records=[make_visit(20, "03 11:50"), make_visit(21, "07 12:10")],
        )
    assert replaced_meals == [
        (utc_timestamp("2024-01-03 12:00"),),
        (utc_timestamp("2024-01-07 12:00"),),
    ]
    assert (
        collect_sorted(feeding.meals_table(spark, folder).read(), "n_visits")
        == [(1,)] * 7 + [(2,)] * 2
    )


def test_skewed_study_is_split_across_partitions_during_merge(spark, tmp_path, folder):
    gas_df = spark.range(90_000).selectExpr(
        "xxhash64(id) AS row_id", "if(id % 3 = 0, 0, id % 999) AS study_seq"
    )
    gas_df.write.parquet(str(tmp_path / "gas"))
    partition_ids = []

    def merge_batch(batch_df, batch_id):
        passing_studies_df = batch_df.sparkSession.range(999).toDF("study_seq")
        admitted_df, _ = split_by_admission(
            batch_df.select("row_id", "study_seq"), passing_studies_df
        )
        partition_ids.extend(
            partition_id
            for _, study_seq, partition_id in collect_sorted(
                admitted_df.selectExpr("*", "spark_partition_id()")
            )
            if study_seq == 0
        )

    with settings(spark, {**SMALL_CLUSTER_CONF, "spark.sql.shuffle.partitions": "8"}):
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "gas"), "gas_measurements"
        ).dropDuplicates(["row_id"])
        await_all([start_merge_stream(stream_df, merge_batch, folder, AVAILABLE_NOW)])
    assert len(partition_ids) == 30_000 and len(set(partition_ids)) > 2


def test_large_pending_backlog_is_sorted_and_resolved_in_many_partitions(
    spark, folder, deliver, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    readings = [
        make_reading(row_id, "01", study_seq=row_id % 2) for row_id in range(2000)
    ]
    deliver(gate.start_gated_admission, gas_measurements=readings, checklists=[])
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in Path(folder, "held").rglob("*.parquet")
        )
        < 200
    )
    deliver(
        gate.start_gated_admission,
        gas_measurements=[],
        checklists=[make_status_record(1, 1, "2026-03-01")],
    )
    assert (
        gate.pending_measurements_table(spark, folder).read().rdd.getNumPartitions()
        >= 20
    )
    assert collect_sorted(gate.read_admission_status(spark, folder)) == [
        (0, 0, 1000, None),
        (1, 1000, 0, utc_timestamp("2026-03-01")),
    ]


def test_reading_feed_pairs_use_no_join_state_and_are_idempotent_on_replay(
    spark, folder, deliver
):
    start_job = feeding.start_reading_feed_pairs
    deliver(
        start_job,
        gas_measurements=[make_reading(1, "01 04:00")],
        intake_records=[make_visit(1, "01 03:00")],
    )
    assert not list(Path(folder, "checkpoint").rglob("*keyToNumValues"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        crash_after(patch, AppendTable, "append")
        deliver(
            start_job,
            gas_measurements=[make_reading(2, "01 05:00")],
            intake_records=[make_visit(2, "01 02:00")],
        )
    deliver(
        start_job,
        gas_measurements=[make_reading(2, "01 05:00"), make_reading(3, "01 06:00")],
        intake_records=[],
    )
    pairs = collect_sorted(
        feeding.read_pairs(spark, folder), "gas_row_id", "intake_row_id"
    )
    assert pairs == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
