"""Release complete, verified studies, and run the end-to-end pipeline from submitted workbooks to exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from herdpool.operators import quality
from herdpool.operators.checklist import ADMITTED, get_held_studies, get_passing_studies
from herdpool.operators.columns import union_parts
from herdpool.operators.measurements import without_copies
from herdpool.operators.skew import semi_join
from herdpool.plans.export import Export, export_share
from herdpool.plans.ingest import ingest_workbooks
from herdpool.plans.quality import run_quality_control
from herdpool.session import run_concurrently
from herdpool.sinks.shares import publish_share
from herdpool.sources.shares import Share
from herdpool.storage.scratch import materialize
from herdpool.storage.versions import new_version, write_tables
from herdpool.template import WORKBOOK_TEMPLATE

_ANIMAL_SHEET = "AnimalCharacteristics"

# A submitted workbook is verified if every template cell has a value and every measured animal is listed.
WORKBOOK_RULES = (
    *(
        quality.Required(
            f"{sheet.lower()}_complete", sheet, tuple(column.name for column in columns)
        )
        for sheet, columns in WORKBOOK_TEMPLATE.items()
    ),
    *(
        quality.ListedIn(
            f"{sheet.lower()}_animal_known", sheet, ("animal_id",), parent=_ANIMAL_SHEET
        )
        for sheet in WORKBOOK_TEMPLATE
        if sheet != _ANIMAL_SHEET
    ),
)


def release_verified(
    pool: Mapping[str, DataFrame],
    studies: DataFrame,
    checklists: DataFrame,
    output: str,
    rules: Sequence[quality.Rule] = quality.RELEASE_RULES,
) -> Share:
    """Publish the deduplicated rows of studies that pass the checklist gate and all rules to ``<output>/share``.

    A study is shared completely or not at all. ``released_studies`` and ``withheld_studies`` (one row per study
    and reason) are written to ``<output>/decisions``, which is not intended for recipients.
    """
    spark = studies.sparkSession
    passing_studies = materialize(
        get_passing_studies(studies, checklists).select("study_seq")
    )
    failures = quality.failing_rows(pool, rules, passing_studies)
    violations = materialize(
        failures.select("study_seq", col("rule_name").alias("reason")).distinct()
    )
    all_studies = union_parts(
        table.select("study_seq") for table in [studies, *pool.values()]
    )
    decisions = {
        "released_studies": passing_studies.join(violations, "study_seq", "left_anti"),
        "withheld_studies": get_held_studies(
            all_studies, studies, checklists
        ).unionByName(violations),
    }
    with new_version(spark, f"{output}/decisions") as version:
        released_studies = write_tables(decisions, version)["released_studies"]
        released_tables = [
            semi_join(df, released_studies, ["study_seq"]) for df in pool.values()
        ]
        tables = dict(
            zip(pool, run_concurrently(spark, without_copies, released_tables))
        )
        return publish_share(spark, tables, f"{output}/share")


def process_submissions(
    workbooks: DataFrame,
    studies: DataFrame,
    gate_run_id: str,
    ingest_run_id: str,
    output: str,
) -> list[Export]:
    """Ingest, validate and share submitted workbooks, then export the share as spreadsheets for recipients.

    Under ``output``, ``pool`` contains the pooled sheets and the decision for every workbook, ``quality`` the report
    for each admitted study, ``share`` the verified studies, and ``export`` that share as XLSX.
    """
    pool = ingest_workbooks(
        workbooks, studies, gate_run_id, ingest_run_id, f"{output}/pool"
    )
    admitted = pool["workbooks"].filter(col("outcome") == ADMITTED)
    report = run_quality_control(
        pool, admitted, f"{output}/quality", WORKBOOK_RULES, row_key="row_no"
    )["report"]
    verified_studies = (
        report.groupBy("study_seq")
        .agg(F.sum("n_failed").alias("n"))
        .filter(col("n") == 0)
    )
    tables = {
        sheet: semi_join(pool[sheet], verified_studies, ["study_seq"])
        for sheet in WORKBOOK_TEMPLATE
    }
    share = publish_share(workbooks.sparkSession, tables, f"{output}/share")
    return export_share(share, f"{output}/export", ["xlsx"])
