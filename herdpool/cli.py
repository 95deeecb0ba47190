"""Command-line interface. See ``python -m herdpool --help``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from herdpool.plans.export import FORMATS, export_share, exported_files
from herdpool.plans.pooling import pool_workbooks
from herdpool.queries import all_queries
from herdpool.session import build_session
from herdpool.sinks.site import INDEX_PAGE
from herdpool.sources.remote import RemoteShare
from herdpool.sources.shares import ShareError, open_share
from herdpool.sources.tables import read_table
from herdpool.storage.versions import (
    current_path,
    publish_tables,
    superseded_version_paths,
)
from herdpool.streaming import devices, feeding, gate, mirrors
from herdpool.streaming.runtime import AVAILABLE_NOW, await_all, read_parquet_stream

# Maps each streaming job name to its start function and input tables.
STREAMS = {
    "checklist_gate": (gate.start_checklist_gate, ["checklists"]),
    "gated_admission": (gate.start_gated_admission, ["gas_measurements", "checklists"]),
    "revision_upsert": (mirrors.start_revision_upsert, ["sheet_rows"]),
    "share_mirror": (mirrors.start_share_mirror, ["intake_records"]),
    "device_quality": (devices.start_device_quality, ["gas_measurements"]),
    "device_silence": (devices.start_device_silence, ["gas_measurements"]),
    "meal_sessions": (feeding.start_meal_sessions, ["intake_records"]),
    "reading_feed_pairs": (
        feeding.start_reading_feed_pairs,
        ["gas_measurements", "intake_records"],
    ),
}

# Maps each query-specific option to the function that parses its value.
_QUERY_OPTION_PARSERS = {
    "as_of": date.fromisoformat,
    "gate_run_id": str,
    "ingest_run_id": str,
    "sheet": str,
    "table": str,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        arguments.command(build_session(), arguments)
    except ShareError as error:
        raise SystemExit(str(error)) from None


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.query]
    query_params = inspect.signature(query).parameters
    options = {
        name: value
        for name in _QUERY_OPTION_PARSERS
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported := options.keys() - query_params.keys():
        raise SystemExit(
            f"{arguments.query} takes no {', '.join(sorted(unsupported))}."
        )
    if "as_of" in query_params:
        options.setdefault("as_of", datetime.now(UTC).date())
    if "output" in query_params:
        options["output"] = arguments.output
    result_df = query(spark, arguments.data_dir, **options)
    if arguments.output:
        result_df = publish_tables({"rows": result_df}, f"{arguments.output}/result")[
            "rows"
        ]
        print(
            f"The result is in {current_path(spark, f'{arguments.output}/result')}/rows"
        )
    result_df.show(truncate=40)


def _run_pool(spark: SparkSession, arguments: argparse.Namespace) -> None:
    studies_df = read_table(spark, arguments.data_dir, "studies")
    run_ids = (arguments.gate_run_id, arguments.ingest_run_id)
    decisions_df = pool_workbooks(
        spark, arguments.folder, studies_df, *run_ids, arguments.output
    )["workbooks"]
    print(f"The pooled tables are in {current_path(spark, arguments.output)}")
    decisions_df.groupBy("outcome").count().orderBy("outcome").show()


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    share = (RemoteShare if arguments.remote else open_share)(spark, arguments.share)
    options = {"run_id": arguments.run_id, "max_rows": arguments.max_rows}
    exports = export_share(share, arguments.folder, arguments.formats, **options)
    print(f"Start at {arguments.folder}/{INDEX_PAGE}")
    for export in exports:
        for path in superseded_version_paths(
            spark, f"{arguments.folder}/{export.stem}"
        ):
            print(f"Superseded, and safe to expire: {path}")
    if exports:
        grouped_files = exported_files(spark, exports).groupBy("stem", "file_format")
        sizes_df = grouped_files.agg(
            count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
        )
        sizes_df.orderBy("stem", "file_format").show(
            len(exports) * len(FORMATS), truncate=False
        )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    start_job, tables = STREAMS[arguments.job]
    streams = [
        read_parquet_stream(spark, f"{arguments.inbox}/{table}", table)
        for table in tables
    ]
    trigger = {"processingTime": arguments.every} if arguments.every else AVAILABLE_NOW
    await_all(start_job(*streams, arguments.output, trigger))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "herdpool", description="Pool, check, share and analyse methane studies."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the queries").set_defaults(command=None)

    run = subparsers.add_parser("run", help="run a query over a data folder")
    run.add_argument("query", choices=all_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument(
        "--output",
        help="where to publish the result and whatever else the query writes",
    )
    for name, parse_value in _QUERY_OPTION_PARSERS.items():
        run.add_argument(f"--{name.replace('_', '-')}", type=parse_value)
    run.set_defaults(command=_run_query)

    pool = subparsers.add_parser(
        "pool", help="pool all sheets of the finished workbooks in a folder"
    )
    pool.add_argument("folder")
    pool.add_argument("data_dir", help="a data folder with the roster, studies")
    pool.add_argument("output")
    pool.add_argument("--gate-run-id", required=True)
    pool.add_argument("--ingest-run-id", required=True)
    pool.set_defaults(command=_run_pool)

    export = subparsers.add_parser(
        "export", help="export every table of a share, or refresh the export"
    )
    export.add_argument(
        "share", help="the folder of a share, or with --remote a credential file"
    )
    export.add_argument("folder")
    export.add_argument("--remote", action="store_true")
    export.add_argument(
        "--formats", nargs="+", choices=FORMATS, default=["xlsx", "html"]
    )
    export.add_argument(
        "--max-rows", type=int, help="the most rows in one workbook or page"
    )
    export.add_argument(
        "--run-id", help="give it again after a stop to skip the finished tables"
    )
    export.set_defaults(command=_run_export)

    stream = subparsers.add_parser(
        "stream", help="take in the files that have arrived in <inbox>/<table>"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument("output")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    stream.set_defaults(command=_run_stream)
    return parser
