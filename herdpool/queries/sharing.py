"""Queries that publish and export the pooled tables and track recipient downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from herdpool.operators import catalog, columns, manifests, page_chains
from herdpool.plans import downloads, export, release
from herdpool.session import run_concurrently
from herdpool.sinks.shares import publish_share
from herdpool.sources.exports import html_rows
from herdpool.sources.shares import TableName
from herdpool.sources.tables import (
    POOLED_TABLES,
    read_as_stored,
    read_pool,
    read_table,
    read_tables,
    table_path,
)
from herdpool.storage.scratch import materialize, result_folder


def verified_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the completed, verified studies as a share and summarise its rows by table and study."""
    gate_inputs = read_tables(spark, data_dir, "studies", "checklists")
    share = release.release_verified(
        read_pool(spark, data_dir), *gate_inputs, result_folder(spark, output)
    )

    def read_row_ids(table: TableName) -> DataFrame:
        return share.scan_table(table).select(
            lit(table.name).alias("table_name"), "study_seq", "row_id"
        )

    return (
        columns.union_parts(run_concurrently(spark, read_row_ids, share.list_tables()))
        .groupBy("table_name", "study_seq")
        .agg(
            count("*").alias("n_rows"),
            F.min("row_id").alias("min_row_id"),
            F.max("row_id").alias("max_row_id"),
        )
    )


def share_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tables: Sequence[str] = POOLED_TABLES,
) -> DataFrame:
    """Share the pooled tables in place, export them as workbooks and HTML pages, and audit the exported files."""
    output_dir = result_folder(spark, output)
    share = publish_share(
        spark,
        {name: table_path(data_dir, name) for name in tables},
        f"{output_dir}/share",
    )
    return export.audit_exports(
        spark, export.export_share(share, f"{output_dir}/export")
    )


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each pooled table as a recipient would receive it."""
    return columns.get_table_shapes(
        {name: timestamps_to_utc(spark, data_dir, name) for name in POOLED_TABLES}
    )


def timestamps_to_utc(
    spark: SparkSession, data_dir: str, table: str = "intake_records"
) -> DataFrame:
    """Prepare a table for recipients by dropping lineage columns and converting timestamps to timezone-naive UTC."""
    return columns.prepare_for_analysis(read_as_stored(spark, data_dir, table))


def xlsx_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "animals",
) -> DataFrame:
    """Export a table as size-limited XLSX workbooks and read it back."""
    df = columns.prepare_for_analysis(read_as_stored(spark, data_dir, table))
    return export.export_table(df, result_folder(spark, output), table, ["xlsx"]).read(
        spark
    )


def html_table_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "animals",
) -> DataFrame:
    """Export a pooled table as size-limited HTML pages and read back each row's markup."""
    df = columns.prepare_for_analysis(read_as_stored(spark, data_dir, table))
    html_dir = export.export_table(
        df, result_folder(spark, output), table, ["html"]
    ).folder("html")
    row_id = get("cells", df.columns.index("row_id")).cast("bigint")
    return (
        html_rows(spark, html_dir)
        .filter(~col("is_header"))
        .select(row_id.alias("row_id"), "row_html")
    )


def catalog_shares(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the shares visible to each pull, in first-seen order."""
    return downloads.list_shares(
        _read_responses(spark, data_dir), result_folder(spark, output)
    )["shares"]


def catalog_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten each pull's paginated table listings into share, schema and table names, in listing order."""
    return downloads.list_tables(
        _read_responses(spark, data_dir), result_folder(spark, output)
    )["tables"]


def manifest_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the data file URLs from every valid manifest."""
    return downloads.list_files(
        _read_responses(spark, data_dir), result_folder(spark, output)
    )["files"]


def share_download_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the tables to download for each pull, with their export names, sizes and errors."""
    return downloads.plan_downloads(
        _read_responses(spark, data_dir), result_folder(spark, output)
    )["download_plan"]


def export_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sanitised export file name for each listed table and flag name collisions."""
    return catalog.build_export_stems(_read_listed_tables(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tables added or removed since each recipient's previous pull."""
    return catalog.catalog_changes(
        catalog.get_pulls(_read_responses(spark, data_dir)),
        _read_listed_tables(spark, data_dir),
    )


def share_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, removed columns and type changes in a shared table between two downloads."""
    return manifests.schema_drift(
        materialize(manifests.logged_schemas(_read_responses(spark, data_dir)))
    )


def snapshot_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each shared table is new since the recipient's previous download."""
    return manifests.snapshot_file_changes(
        materialize(manifests.logged_manifests(_read_responses(spark, data_dir)))
    )


def listing_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's pagination tokens to check whether the pull retrieved the full catalog."""
    pages = catalog.parse_listing_pages(
        _read_responses(spark, data_dir), catalog.SHARE_LISTING, catalog.TABLE_LISTING
    )
    return page_chains.audit_listing_chains(pages)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "share_responses")


def _read_listed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.get_distinct_tables(
        catalog.parse_listing_pages(
            _read_responses(spark, data_dir), catalog.TABLE_LISTING
        )
    )
