"""Checklist quality gate: a study's data are processed only once every sheet has a final status."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    get,
    lit,
    lower,
    max_by,
    posexplode,
    size,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from herdpool.functions.planning import typed_literal
from herdpool.functions.text import quoted
from herdpool.functions.times import utc_date
from herdpool.operators.columns import union_parts
from herdpool.operators.measurements import count_distinct_rows
from herdpool.operators.skew import (
    anti_join,
    id_block,
    semi_join,
    get_latest_by_key,
    lookup_join,
    with_preceding_aggregate,
)
from herdpool.template import CHECKLIST_COLUMNS, COMPLETED, FINAL_STATUSES, NOT_RELEVANT

DAYS_TO_COMPLETE = 30
ADMITTED, HELD = "admitted", "held"

# Pooled tables that come from a single sheet and so have no sheet column.
_SINGLE_SHEET_TABLES = {
    "animals": "animalcharacteristics",
    "trial_periods": "experimentaldesign",
}
_UNPOOLED_SHEETS = (
    "digestibility",
    "greenfeedsettings",
    "greenfeeddatafilereference",
    "respirationchambersettings",
)


def count_open_sheets(statuses: Column) -> Column:
    """Count the sheets without a final status. Blank, differently spelt and padded values all count as open."""
    return len(CHECKLIST_COLUMNS) - size(
        F.filter(statuses, lambda status: status.isin(*FINAL_STATUSES))
    )


def get_status_history(checklists: DataFrame) -> DataFrame:
    """Return every saved Status row with its number of open sheets. Supports streaming input."""
    return checklists.filter(col("row_label") == "Status").select(
        "study_seq",
        "entry_id",
        "saved_at",
        count_open_sheets(array(*CHECKLIST_COLUMNS)).alias("n_open"),
    )


def get_current_status(checklists: DataFrame) -> DataFrame:
    """Return each study's latest Status row with a ``passed`` flag. Supports streaming input."""
    return (
        get_status_history(checklists)
        .groupBy("study_seq")
        .agg(F.max(struct("saved_at", "entry_id", "n_open")).alias("last"))
        .select("study_seq", "last.entry_id", "last.saved_at", "last.n_open")
        .withColumn("passed", col("n_open") == 0)
    )


def get_passing_studies(studies: DataFrame, checklists: DataFrame) -> DataFrame:
    """Filter the roster to the studies that pass the checklist gate."""
    return studies.join(
        get_current_status(checklists).filter("passed"), "study_seq", "left_semi"
    )


def get_held_studies(
    df: DataFrame, studies: DataFrame, checklists: DataFrame
) -> DataFrame:
    """Return the studies in ``df`` that fail the checklist gate, each with the ``reason``."""
    reason = (
        when(col("listed").isNull(), "not_on_roster")
        .when(col("passed").isNull(), "no_checklist")
        .when(~col("passed"), "checklist_open")
    )
    return (
        df.select("study_seq")
        .distinct()
        .join(
            studies.select("study_seq", lit(True).alias("listed")), "study_seq", "left"
        )
        .join(get_current_status(checklists), "study_seq", "left")
        .select("study_seq", reason.alias("reason"))
        .dropna(subset="reason")
    )


def split_by_admission(
    df: DataFrame, passing_studies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table into the rows of passing studies and the rest, both unchanged."""
    return semi_join(df, passing_studies, ["study_seq"]), anti_join(
        df, passing_studies, ["study_seq"]
    )


def with_admission(df: DataFrame, passing_studies: DataFrame) -> DataFrame:
    """Add an ``admission`` column (``admitted`` or ``held``). Unlike a split, this scans the input only once."""
    admitted = passing_studies.select("study_seq", lit(ADMITTED).alias("admission"))
    joined = lookup_join(df, admitted, ["study_seq"])
    return joined.select(
        *map(quoted, df.columns), coalesce("admission", lit(HELD)).alias("admission")
    )


def checklist_gate(studies: DataFrame, checklists: DataFrame) -> DataFrame:
    """Add ``passed``, ``n_open`` and ``completed_on`` to the roster.

    The completion date is that of the first save after the last one with an open sheet, so reopening a sheet
    resets the study's completion.
    """
    history = get_status_history(checklists).withColumn("save", _save_order())
    last_open = (
        history.filter(col("n_open") > 0)
        .groupBy("study_seq")
        .agg(F.max("save").alias("last_open"))
    )
    is_after_last_open = col("last_open").isNull() | (col("save") > col("last_open"))
    gate_results = (
        lookup_join(history, last_open, ["study_seq"])
        .groupBy("study_seq")
        .agg(
            max_by("n_open", "save").alias("n_open"),
            utc_date(F.min(when(is_after_last_open, col("saved_at")))).alias(
                "completed_on"
            ),
        )
    )
    return studies.join(gate_results, "study_seq", "left").select(
        *studies.columns,
        col("completed_on").isNotNull().alias("passed"),
        coalesce("n_open", lit(len(CHECKLIST_COLUMNS))).alias("n_open"),
        "completed_on",
    )


def checklist_long(checklists: DataFrame) -> DataFrame:
    """Unpivot each study's latest Status and Notes rows into one row per sheet, including blanks."""

    def get_latest_values(label: str) -> Column:
        return max_by(
            array(*CHECKLIST_COLUMNS), when(col("row_label") == label, _save_order())
        )

    return (
        checklists.groupBy("study_seq")
        .agg(
            get_latest_values("Status").alias("status"),
            get_latest_values("Notes").alias("notes"),
        )
        .select(
            "*",
            posexplode(typed_literal(CHECKLIST_COLUMNS, "array<string>")).alias(
                "position", "sheet"
            ),
        )
        .select(
            "study_seq",
            "sheet",
            *(get(name, "position").alias(name) for name in ("status", "notes")),
        )
    )


def deadline_status(
    studies: DataFrame, checklists: DataFrame, as_of: date, days: int = DAYS_TO_COMPLETE
) -> DataFrame:
    """Report whether each study was completed within ``days`` of receiving its workbook, as known on ``as_of``."""
    gate_results = checklist_gate(
        studies, checklists.filter(utc_date("saved_at") <= lit(as_of))
    )
    delay = datediff(coalesce("completed_on", lit(as_of)), "due_on")
    state = (
        when(delay.isNull(), "unknown")
        .when(col("passed"), when(delay > 0, "late").otherwise("on_time"))
        .otherwise(when(delay > 0, "overdue").otherwise("open"))
    )
    return gate_results.withColumn("due_on", date_add("links_received", days)).select(
        "study_seq",
        "due_on",
        "completed_on",
        state.alias("deadline_state"),
        when(delay < 0, 0).otherwise(delay).alias("days_over"),
    )


def audit_completion_order(gate_results: DataFrame) -> DataFrame:
    """Flag studies completed while an earlier study in the lab's agreed order was still open."""
    incomplete_sentinel = 2**31 - 1
    completions = (
        gate_results.dropna(subset="agreed_order")
        .groupBy("lab", "agreed_order")
        .agg(
            F.max(coalesce(unix_date("completed_on"), lit(incomplete_sentinel))).alias(
                "done"
            )
        )
    )
    completions = with_preceding_aggregate(
        completions,
        "earlier_done",
        F.max,
        col("done"),
        ["lab"],
        ["agreed_order"],
        id_block("agreed_order"),
    )
    out_of_order = coalesce(col("earlier_done") > unix_date("completed_on"), lit(False))
    return lookup_join(gate_results, completions, ["lab", "agreed_order"]).select(
        "study_seq",
        "lab",
        "agreed_order",
        "completed_on",
        out_of_order.alias("out_of_order"),
    )


def find_checklist_data_mismatches(
    checklists: DataFrame, pool: Mapping[str, DataFrame]
) -> DataFrame:
    """Find sheets marked Completed that have no pooled rows, and sheets marked Not relevant that have some."""

    def select_sheet_rows(name: str) -> DataFrame:
        sheet = (
            lit(_SINGLE_SHEET_TABLES[name])
            if name in _SINGLE_SHEET_TABLES
            else col("sheet")
        )
        return pool[name].select("study_seq", sheet.alias("sheet"), "row_id")

    counts = count_distinct_rows(
        union_parts(map(select_sheet_rows, pool)),
        ["study_seq", "sheet"],
        {"n_rows": None},
    )
    history = checklists.filter(col("row_label") == "Status").withColumn(
        "cells", struct(*CHECKLIST_COLUMNS)
    )
    statuses = (
        get_latest_by_key(history, ["study_seq"], _save_order(), ["cells"])
        .select("study_seq", "cells.*")
        .drop(*_UNPOOLED_SHEETS)
        .unpivot("study_seq", None, "sheet", "status")
    )
    status = col("status")
    is_empty = col("n_rows").isNull()
    finding = when((status == COMPLETED) & is_empty, "completed_but_empty").when(
        (status == NOT_RELEVANT) & ~is_empty, "not_relevant_but_filled"
    )
    return (
        statuses.join(
            counts.withColumn("sheet", lower("sheet")), ["study_seq", "sheet"], "left"
        )
        .select(
            "study_seq",
            "sheet",
            zeroifnull("n_rows").alias("n_rows"),
            finding.alias("finding"),
        )
        .dropna(subset="finding")
    )


def _save_order() -> Column:
    return struct("saved_at", "entry_id")
