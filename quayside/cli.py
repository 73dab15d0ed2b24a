"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from quayside.catalogue import reports
from quayside.history import json_import
from quayside.plans import scorecard_job
from quayside.plans.order_drops import FirstSubmissionTable
from quayside.plans.warehouse import Warehouse, control_totals
from quayside.session import build_session
from quayside.settings import Settings
from quayside.sources import schemas
from quayside.sources.csv_files import publish_csv, write_csv
from quayside.sources.order_files import ingest_lines, read_lines
from quayside.sources.retention import find_expired_versions
from quayside.sources.scratch import scratch_scope
from quayside.sources.tables import HISTORY_FOLDER, WAREHOUSE_FOLDER, Tables
from quayside.sources.versions import VersionStore
from quayside.streaming.defects import DefectMatches
from quayside.streaming.job import read_inbox_batch, read_inbox_stream
from quayside.streaming.lifecycle import OrderLifecycles
from quayside.streaming.orders import (
    DeliveryWindows,
    EnrichedOrders,
    IntakeAudit,
    LiveScorecard,
)
from quayside.streaming.snapshots import Watchlist

# Job name -> (job class, streaming input tables, static input tables).
STREAMS = {
    "orders": (
        EnrichedOrders,
        [schemas.PURCHASE_ORDERS],
        [schemas.SUPPLIERS, schemas.TARIFFS],
    ),
    "scorecard": (
        LiveScorecard,
        [schemas.PURCHASE_ORDERS],
        [schemas.SUPPLIERS, schemas.TARIFFS],
    ),
    "intake": (IntakeAudit, [schemas.PURCHASE_ORDERS], [schemas.SUPPLIERS]),
    "windows": (DeliveryWindows, [schemas.PURCHASE_ORDERS], [schemas.SUPPLIERS]),
    "defects": (DefectMatches, [schemas.PURCHASE_ORDERS, schemas.DEFECTS], []),
    "lifecycle": (OrderLifecycles, [schemas.UPDATES], []),
    "watchlist": (Watchlist, [schemas.STORED_HISTORY], []),
}


def run(args: Namespace) -> None:
    """Run the full scorecard job on a folder of five CSV exports; the tag defaults to today."""
    _run_job(scorecard_job.run_scorecard, args)


def refresh(args: Namespace) -> None:
    """Run the monthly scorecard refresh; the tag defaults to the current month."""
    _run_job(scorecard_job.refresh_month, args)


def _run_job(job: Callable[..., scorecard_job.Run], args: Namespace) -> None:
    settings = _load_settings(args)
    result = job(
        build_session(), args.data, args.output, args.tag, settings, args.run_id
    )
    differences = result.reports["differences"]
    alerts = result.reports["alerts"]
    print(
        f"Recorded snapshot {result.snapshot_tag}; the history now holds {result.snapshots}."
    )
    print(f"{differences.count()} suppliers compared, {alerts.count()} alerts raised.")
    result.reports["audit"].show()
    alerts.select("message").show(truncate=False)


def _load_settings(args: Namespace) -> Settings:
    if not args.settings:
        return Settings()
    return Settings.from_json(Path(args.settings).read_text(encoding="utf-8"))


def load(args: Namespace) -> None:
    """Overwrite the stored tables from a folder of five CSV exports, and show control totals."""
    settings = _load_settings(args)
    warehouse = scorecard_job.load_exports(
        build_session(), args.data, args.output, settings
    )
    control_totals(warehouse).show(truncate=False)


def sql(args: Namespace) -> None:
    """Run a SQL query against the stored tables and the clean_purchase_orders view."""
    warehouse = Warehouse.open(build_session(), f"{args.output}/{WAREHOUSE_FOLDER}")
    for name in args.view:
        reports()[name](warehouse.spark, args.output).createOrReplaceTempView(name)
    _write_output(warehouse.sql(args.query), args)


def report(args: Namespace) -> None:
    """Compute one report from an output folder or from a folder of Parquet tables."""
    report_fn = reports()[args.name]
    options = dict(_parse_option(report_fn, option) for option in args.option)
    _write_output(report_fn(build_session(), args.tables, **options), args)


def publish(args: Namespace) -> None:
    """Compute reports from an output folder and publish each as CSV in OUTPUT/reports/NAME."""
    spark = build_session()
    for name in args.names:
        with scratch_scope():
            print(
                publish_csv(
                    reports()[name](spark, args.output), f"{args.output}/reports/{name}"
                )
            )


def _parse_option(report_fn: Callable[..., Any], option: str) -> tuple[str, Any]:
    """Parse a NAME=VALUE option. VALUE is JSON unless the parameter defaults to a str or None."""
    name, _, value = option.partition("=")
    _, _, *parameters = inspect.signature(report_fn).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in parameters}
    if name not in defaults:
        raise SystemExit(
            f"unknown option {name!r}; this report takes {sorted(defaults)}"
        )
    if defaults[name] is None or isinstance(defaults[name], str):
        return name, value
    return name, _apply_overrides(defaults[name], json.loads(value))


def _apply_overrides(default: Any, overrides: Any) -> Any:
    """Merge overrides into a settings dataclass, or a dict of them with a 'default' entry.

    Any other default value is replaced outright.
    """
    if is_dataclass(default):
        return replace(default, **overrides)
    if isinstance(default, dict):
        return default | {
            name: _apply_overrides(default["default"], overrides[name])
            for name in overrides
        }
    return overrides


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.csv:
        write_csv(df, args.csv)
    elif args.parquet:
        df.write.parquet(args.parquet)
    else:
        df.show(truncate=40)


def list_reports(args: Namespace) -> None:
    """List the available reports and their descriptions."""
    for name, report_fn in reports().items():
        print(f"{name:30} {inspect.getdoc(report_fn).splitlines()[0]}")


def stream(args: Namespace) -> None:
    """Incrementally update a table from Parquet files arriving in INBOX/TABLE_NAME."""
    spark = build_session()
    job_class, stream_specs, static_specs = STREAMS[args.job]
    if static_specs and not args.tables:
        raise SystemExit(f"the {args.job} stream needs --tables")
    job = job_class(spark, args.output, args.interval)
    inputs = [
        read_inbox_stream(spark, spec, f"{args.inbox}/{spec.name}")
        for spec in stream_specs
    ]
    if static_specs:
        inbox_batch = read_inbox_batch(
            spark, stream_specs[0], f"{args.inbox}/{stream_specs[0].name}"
        )
        inputs += [*map(Tables(spark, args.tables).read, static_specs), inbox_batch]
    if job_class is LiveScorecard:
        inputs.append(Tables(spark, args.tables).settings.risk)
    job.start(*inputs).awaitTermination()
    _write_output(job.read(), args)


def ingest(args: Namespace) -> None:
    """Load order files with differing headers, and quarantine the lines that cannot be loaded."""
    result = ingest_lines(read_lines(build_session(), args.files), args.output)
    print(f"Loaded {result.accepted.count()} lines. Quarantined:")
    result.quarantined.groupBy("outcome").count().show()


def merge_drop(args: Namespace) -> None:
    """Merge one Parquet drop of raw order rows into a stored table of clean orders."""
    spark = build_session()
    submissions = spark.read.schema(schemas.PURCHASE_ORDERS.schema).parquet(args.drop)
    FirstSubmissionTable(spark, args.output).merge(submissions, args.number)


def import_history(args: Namespace) -> None:
    """Initialize an output folder's snapshot history from JSON documents."""
    spark = build_session()
    history_dir = f"{args.output}/{HISTORY_FOLDER}"
    if args.single_file:
        records = json_import.read_json_array_history(spark, args.source)
    else:
        records = json_import.read_json_history(spark, args.source)
    imported = json_import.import_history(records, history_dir)
    print(f"Imported {imported.count()} records into {history_dir}.")


def current(args: Namespace) -> None:
    """Print the path to the current version of a published result, for downstream tools."""
    print(VersionStore(build_session(), args.folder).current_path())


def expired(args: Namespace) -> None:
    """List the versions of a published result that are safe to delete."""
    for version in find_expired_versions(build_session(), args.folder, args.keep):
        print(version.path)


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each subcommand handler's docstring as its help text."""
    parser = ArgumentParser(
        "quayside", description="Supplier risk and tariff analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], **positional: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument, help_text in positional.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    data_help = "folder with the five CSV exports"
    output_help = "folder that results are published to"
    tables_help = "an output folder, or a folder with one NAME.parquet per table"
    for name, handler in (("run", run), ("refresh", refresh), ("load", load)):
        job_parser = add_command(name, handler, data=data_help, output=output_help)
        job_parser.add_argument(
            "--settings", help="JSON file with weights, tiers and alert limits"
        )
        if handler is not load:
            job_parser.add_argument("--tag", help="name of the snapshot")
            job_parser.add_argument(
                "--run-id", help="a run with this id is recorded only once"
            )
    sql_parser = add_command("sql", sql, output=output_help, query="SQL text")
    report_name_kwargs = {"choices": reports(), "metavar": "NAME"}
    sql_parser.add_argument(
        "--view",
        action="append",
        default=[],
        help="a report to query",
        **report_name_kwargs,
    )

    report_parser = add_command("report", report)
    report_parser.add_argument(
        "name", help="see the list command", **report_name_kwargs
    )
    report_parser.add_argument("tables", help=tables_help)
    report_parser.add_argument(
        "--option", action="append", default=[], metavar="NAME=VALUE"
    )
    add_command("publish", publish, output=output_help).add_argument(
        "names", nargs="+", **report_name_kwargs
    )
    add_command("list", list_reports)

    stream_parser = add_command("stream", stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "inbox", help="folder with one subfolder of arriving files per table"
    )
    stream_parser.add_argument(
        "output", help="folder for the job's checkpoint and tables"
    )
    stream_parser.add_argument(
        "--tables", help=f"for suppliers and tariffs: {tables_help}"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and end"
    )

    for subparser in (sql_parser, report_parser, stream_parser):
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--csv", metavar="NEW_FOLDER", help="write all rows, not a preview"
        )
        output_group.add_argument(
            "--parquet", metavar="NEW_FOLDER", help="write all rows, not a preview"
        )

    add_command(
        "ingest", ingest, files="folder with CSV order files", output=output_help
    )
    merge_parser = add_command(
        "merge-drop", merge_drop, drop="Parquet file or folder", output=output_help
    )
    merge_parser.add_argument(
        "number", type=int, help="the drop's number; merging it again does nothing"
    )
    import_parser = add_command(
        "import-history",
        import_history,
        source="JSON file or folder",
        output=output_help,
    )
    import_parser.add_argument(
        "--single-file", action="store_true", help="one JSON list of all runs"
    )
    folder_help = "a result's folder, such as OUTPUT/dashboard_export"
    add_command("current", current, folder=folder_help)
    expired_parser = add_command("expired", expired, folder=folder_help)
    expired_parser.add_argument(
        "--keep", type=int, default=1, help="how many versions must stay readable"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, defaulting to the process's command-line arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    args.action(args)
