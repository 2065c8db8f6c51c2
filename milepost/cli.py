"""Run Milepost's batch stages, queries and streaming jobs."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from milepost.concurrency import MAX_CONCURRENT_JOBS
from milepost.plans.end_to_end import STAGES, Stages
from milepost.plans.ingest.exporting import (
    ACCIDENT_EXPORT,
    EXPORT_FOLDER,
    import_database,
)
from milepost.plans.ingest.loading import ACCIDENT_TABLE
from milepost.plans.ingest.relational import copy_to_database
from milepost.plans.training.promotion import retrain
from milepost.plans.warehouse import corrections
from milepost.plans.warehouse.audit import compare_by_state
from milepost.plans.warehouse.loading import open_warehouse
from milepost.queries import all_queries
from milepost.schema import FEED_SCHEMA
from milepost.scratch import materialize
from milepost.session import build_session
from milepost.sources.avro import read_avro
from milepost.sources.jdbc import Database
from milepost.streaming import alerts, counts, dashboard, intake, scoring
from milepost.workspace import Workspace

STREAMS = {
    job.name: job
    for job in (
        intake.CleanRaw,
        intake.ValidatedAppend,
        intake.LatestReports,
        counts.HourlyStateCounts,
        counts.SeverityDistribution,
        alerts.SeverityEscalations,
        alerts.CityBursts,
        scoring.ScoreSeverity,
        dashboard.RefreshDashboard,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    spark = build_session(hive=options.hive)
    options.run(Workspace(spark, options.root, options.database), options)


def _run_stages(workspace: Workspace, options: Namespace) -> None:
    """Run batch stages and list their outputs."""
    training_kwargs = {
        "fits_at_once": options.fits_at_once,
        "training_table": options.training_table,
    }
    stages = Stages(workspace, options.raw, **training_kwargs)
    stages.run(options.names or STAGES).show(truncate=False)


def _run_query(workspace: Workspace, options: Namespace) -> None:
    """Run a query on a folder of datasets and save the result as the table <name>_result."""
    query = all_queries()[options.name]
    query_kwargs = (
        {"workspace": workspace}
        if "workspace" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(workspace.spark, options.data_dir, **query_kwargs)
    workspace.table(f"{options.name}_result").store(result_df).show()


def _merge(workspace: Workspace, options: Namespace) -> None:
    """Upsert new and updated reports into the warehouse."""
    messages_df = workspace.spark.read.schema(FEED_SCHEMA).parquet(options.messages)
    quarantine_path = workspace.path(corrections.QUARANTINE_FOLDER)
    outcomes_df = corrections.upsert_messages(
        open_warehouse(workspace), messages_df, quarantine_path
    )
    outcomes_df.groupBy("outcome").count().show()


def _retrain(workspace: Workspace, options: Namespace) -> None:
    """Retrain the severity model with new reports and promote it if it performs better."""
    messages_df = workspace.spark.read.schema(FEED_SCHEMA).parquet(options.messages)
    accidents = options.training_table or open_warehouse(workspace).read()
    retrain(workspace, accidents, messages_df, options.models)


def _audit(workspace: Workspace, _: Namespace) -> None:
    """Reconcile the warehouse with the export by state and fail on any mismatch."""
    export_df = read_avro(workspace.spark, workspace.path(ACCIDENT_EXPORT))
    comparison_df = materialize(
        compare_by_state(export_df, open_warehouse(workspace).read())
    )
    workspace.report_rows("audit", comparison_df, ["state"])
    if mismatch_count := comparison_df.filter("status = 'differs'").count():
        raise SystemExit(f"States that differ from the export: {mismatch_count}")


def _import_tables(workspace: Workspace, options: Namespace) -> None:
    """Copy every table of a relational database to Avro files."""
    profile_df = import_database(
        _create_database(workspace, options), workspace.path(EXPORT_FOLDER)
    )
    workspace.report_rows("imported_columns", profile_df, ["table_name", "position"])


def _export_to_database(workspace: Workspace, options: Namespace) -> None:
    """Copy the loaded accidents to a relational database."""
    accidents_df = workspace.spark.read.parquet(
        workspace.table(ACCIDENT_TABLE).location
    )
    row_count = copy_to_database(accidents_df, _create_database(workspace, options))
    workspace.report_lines("database_copy", [f"Copied rows: {row_count}"])


def _create_database(workspace: Workspace, options: Namespace) -> Database:
    credentials = {"user": options.user} if options.user else {}
    if options.password_file:
        credentials["password"] = options.password_file.read_text(
            encoding="utf-8"
        ).rstrip("\r\n")
    return Database(workspace.spark, options.url, credentials, options.connections)


def _run_stream(workspace: Workspace, options: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    job_cls = STREAMS[options.job]
    job = (
        job_cls(workspace, options.model)
        if job_cls is scoring.ScoreSeverity
        else job_cls(workspace)
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.follow(options.inbox, options.state_partitions, **trigger).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="milepost", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, **kwargs) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.add_argument("--root", required=True, help="folder for all outputs")
        subparser.add_argument(
            "--database", default="milepost", help="catalog database for all tables"
        )
        subparser.add_argument(
            "--hive", action="store_true", help="keep tables in the Hive metastore"
        )
        subparser.set_defaults(run=handler)
        return subparser

    stages_parser = add_command("stages", _run_stages)
    stages_parser.add_argument(
        "names", nargs="*", help=f"some of {', '.join(STAGES)}; all by default"
    )
    stages_parser.add_argument("--raw", help="raw CSV file or folder; needed to ingest")
    stages_parser.add_argument(
        "--fits-at-once",
        type=int,
        default=MAX_CONCURRENT_JOBS,
        help="per kind of model",
    )

    retrain_parser = add_command("retrain", _retrain)
    retrain_parser.add_argument("messages", help="Parquet file or folder of the feed")
    retrain_parser.add_argument(
        "--models", help="folder of the versions; by default in the root"
    )
    for training_parser in (stages_parser, retrain_parser):
        training_parser.add_argument(
            "--training-table", help="as database.name; the warehouse by default"
        )

    queries = all_queries()
    query_help = "\n".join(
        f"{name}\n    {q.__doc__.splitlines()[0]}" for name, q in queries.items()
    )
    query_parser = add_command(
        "query",
        _run_query,
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query_parser.add_argument("data_dir", help="folder of Parquet datasets")

    add_command("merge", _merge).add_argument(
        "messages", help="Parquet file or folder of the feed"
    )
    add_command("audit", _audit)

    for jdbc_parser in (
        add_command("import", _import_tables),
        add_command("copy", _export_to_database),
    ):
        jdbc_parser.add_argument("url", help="JDBC address")
        jdbc_parser.add_argument("--user")
        jdbc_parser.add_argument("--password-file", type=Path)
        jdbc_parser.add_argument(
            "--connections", type=int, default=Database.connections
        )

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("inbox", help="folder in which Parquet files arrive")
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop when caught up"
    )
    stream_parser.add_argument(
        "--model", help="saved model to score with; the tuned forest by default"
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first start"
    )
    return parser
