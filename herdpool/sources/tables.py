"""Schemas and readers for the tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from herdpool.sources.parquet import read_with_merged_schema
from herdpool.storage.files import literal_path
from herdpool.template import CHECKLIST_COLUMNS


def _build_pooled_schema(columns_ddl: str) -> str:
    return (
        f"row_id bigint, study_seq bigint, {columns_ddl}, sequence bigint, "
        "workbook_file string, workbook_path string, gate_run_id string, ingest_run_id string"
    )


_POOLED_SCHEMAS = {
    "animals": _build_pooled_schema(
        "animal_id bigint, ear_tag string, rfid string, sex string, breed string, birth_date date, "
        "treatment_group string, remarks string"
    ),
    "trial_periods": _build_pooled_schema(
        "treatment_group string, period_start date, period_end date, treatment string, diet_code string, "
        "housing string, intake_method string"
    ),
    "diet_entries": _build_pooled_schema(
        "sheet string, diet_code string, component string, amount double"
    ),
    "intake_records": _build_pooled_schema(
        "sheet string, animal_id bigint, record_date date, fed_at timestamp_ltz, dmi_kg double"
    ),
    "production_records": _build_pooled_schema(
        "sheet string, animal_id bigint, record_date date, milk_kg double, fat_pct double, "
        "protein_pct double, lactose_pct double, weight_kg double"
    ),
    "gas_measurements": _build_pooled_schema(
        "sheet string, animal_id bigint, device_id string, measured_at timestamp_ltz, duration_s int, "
        "ch4 double, co2 double, airflow double, reviewer_ok boolean, source_file string, "
        "file_time timestamp_ntz, uploaded_at timestamp_ltz"
    ),
}
POOLED_TABLES = tuple(_POOLED_SCHEMAS)

SCHEMAS = {
    "studies": (
        "study_seq bigint, lab string, study_no int, agreed_order int, data_manager string, "
        "links_received date"
    ),
    "workbooks": (
        "workbook_id bigint, file_name string, folder string, copy_kind string, shared_with array<string>, "
        "modified_at timestamp_ltz, file_bytes binary"
    ),
    "checklists": (
        "entry_id bigint, study_seq bigint, saved_at timestamp_ltz, row_label string, "
        + ", ".join(f"{name} string" for name in CHECKLIST_COLUMNS)
    ),
    "sheet_rows": (
        "study_seq bigint, revision int, saved_at timestamp_ltz, sheet string, row_no int, cells array<string>"
    ),
    "breed_lines": "line_no bigint, line_text string",
    "share_responses": (
        "response_id bigint, pull_id bigint, recipient_id bigint, fetched_at timestamp_ltz, "
        "request_kind string, share_name string, schema_name string, table_name string, page_token string, "
        "body string"
    ),
    **_POOLED_SCHEMAS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its standard schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(table_path(data_dir, name))
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables with :func:`read_table`, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_pool(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six pooled tables using their standard schemas, keyed by table name."""
    return dict(zip(POOLED_TABLES, read_tables(spark, data_dir, *POOLED_TABLES)))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the merged schema of all its files."""
    return read_with_merged_schema(spark, [table_path(data_dir, name)])


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions. Use before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
