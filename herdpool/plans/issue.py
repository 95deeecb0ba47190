"""Generate a blank workbook for each study on the roster."""

import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when

from herdpool.functions.names import build_workbook_name
from herdpool.functions.text import folded
from herdpool.sinks.xlsx import text_row, write_workbook
from herdpool.sources.tables import repartition_small_scan
from herdpool.sources.xlsx import count_sheets
from herdpool.storage import files
from herdpool.storage.versions import publish_tables
from herdpool.template import CHECKLIST_SHEET, DATA_SHEETS, FULL_TEMPLATE

_MAX_NAME_BYTES = 255


def blank_workbook() -> bytes:
    """Build a workbook with an empty checklist and a header row on every data sheet."""
    checklist = [
        text_row([None, *DATA_SHEETS]),
        text_row(["Status"]),
        text_row(["Notes"]),
    ]
    data_sheets = {
        sheet: [text_row([column.header for column in columns])]
        for sheet, columns in FULL_TEMPLATE.items()
    }
    buffer = io.BytesIO()
    write_workbook(buffer, {CHECKLIST_SHEET: checklist, **data_sheets})
    return buffer.getvalue()


def issue_workbooks(studies: DataFrame, output: str) -> DataFrame:
    """Write a blank workbook for each study to ``<output>/workbooks`` and publish the recipient list.

    Existing workbooks may contain a contributor's work and are never overwritten, so the job can be rerun as the
    roster grows. A study whose roster entry yields no file name is not ``issued``. A name that is too long or contains
    a NUL fails the job before anything is written. The result is published as ``recipients`` in ``<output>/log``.
    """
    file_name = build_workbook_name(col("study_seq"), col("lab"), col("study_no"))
    is_invalid_name = (octet_length(file_name) > _MAX_NAME_BYTES) | file_name.contains(
        "\0"
    )
    n_invalid, first_invalid = (
        studies.filter(is_invalid_name).agg(count("*"), F.min("study_seq")).first()
    )
    if n_invalid:
        raise ValueError(
            f"The workbook name of study {first_invalid} ({n_invalid} in all) has over {_MAX_NAME_BYTES} bytes or a NUL."
        )
    share_with = when(file_name.isNotNull(), folded("data_manager"))
    planned_files = studies.select(
        "study_seq", file_name.alias("file_name"), share_with.alias("share_with")
    )
    folder = files.qualify_path(studies.sparkSession, f"{output}/workbooks")
    written_files = repartition_small_scan(planned_files).mapInArrow(
        partial(_write_missing_workbooks, folder=folder, content=blank_workbook()),
        "study_seq bigint, file_name string, share_with string, n_sheets int",
    )
    is_issued = col("file_name").isNotNull().alias("issued")
    recipients = written_files.select(
        "study_seq", is_issued, "file_name", "n_sheets", "share_with"
    )
    return publish_tables({"recipients": recipients}, f"{output}/log")["recipients"]


def _write_missing_workbooks(
    batches: Iterator[pa.RecordBatch], folder: str, content: bytes
) -> Iterator[pa.RecordBatch]:
    filesystem, path = files.task_filesystem(folder)
    filesystem.create_dir(path)

    def ensure_workbook(name: str) -> int | None:
        target = f"{path}/{name}"
        if filesystem.get_file_info(target).type == FileType.NotFound:
            with files.whole_file(filesystem, target) as stream:
                stream.write(content)
        with filesystem.open_input_stream(target) as stream:
            return count_sheets(stream.read())

    for batch in batches:
        sheet_counts = [
            name and ensure_workbook(name) for name in batch["file_name"].to_pylist()
        ]
        yield batch.append_column("n_sheets", pa.array(sheet_counts, pa.int32()))
