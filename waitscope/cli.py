"""Build, update and query a wait-list warehouse from the command line."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from waitscope.catalog import FACT_REPORTS, run_report, table_queries
from waitscope.errors import WaitscopeError
from waitscope.folders import require_unused_path, write_new_parquet
from waitscope.plans.build import build_from_workbooks
from waitscope.plans.corrections import merge_revisions, reload_year
from waitscope.plans.delivery import deliver_release, delivery_log
from waitscope.plans.resume import resume_load
from waitscope.plans.warehouse import Warehouse
from waitscope.quality.validation import control_totals
from waitscope.schema import RAW_SCHEMA, REVISION_SCHEMA, YEAR
from waitscope.session import get_session
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.deliveries import FORMATS, open_delivery
from waitscope.sources.fact_table import read_fact
from waitscope.sources.manifest import folder_manifest
from waitscope.streaming import corrections, release_rows, workbook_ingest
from waitscope.streaming.running import StreamTarget, read_landing_stream, await_queries

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Streaming jobs that read Parquet files, each paired with its input schema.
_ROW_STREAMS = {
    "clean-release": (release_rows.stream_clean_release, RAW_SCHEMA),
    "regional-waits": (release_rows.stream_regional_waits, RAW_SCHEMA),
    "latest-revisions": (corrections.stream_latest_revisions, REVISION_SCHEMA),
    "revision-activity": (corrections.stream_revision_activity, REVISION_SCHEMA),
}

# Snapshot readers for jobs that store their output as a changelog.
_CURRENT_TABLES = {
    "regional-waits": release_rows.current_regional_waits,
    "latest-revisions": corrections.current_figures,
    "revision-activity": corrections.current_activity,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or write its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in table_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return 0

    if "warehouse" in args:
        args.warehouse = Warehouse(args.warehouse, args.database)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("waitscope").setLevel(logging.INFO)
    try:
        spark = get_session()
        if getattr(args, "output", None):
            require_unused_path(spark, args.output)
        result = args.run(spark, args)
        if result is not None and args.output:
            write_new_parquet(result, args.output)
        elif result is not None:
            result.show(args.rows, truncate=40)
    except WaitscopeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the warehouse from a folder of workbooks, rejecting invalid workbooks entirely."""
    build_from_workbooks(spark, args.folder, args.warehouse, args.settings)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate a release's files and, if all pass, publish it to replace the previous release."""
    reports = deliver_release(
        spark,
        args.source,
        args.warehouse,
        args.settings,
        args.name,
        args.prior,
        _get_formats(args),
    )
    return reports["validation"]


def _log(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every delivery, published or rejected, with its validation results."""
    return delivery_log(spark, args.warehouse).orderBy("run_number")


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume an interrupted load from its completed export."""
    return resume_load(spark, args.warehouse, args.settings)


def _reload_year(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace one fiscal year from a release, leaving the others untouched."""
    raw_df = open_delivery(
        spark, args.source, args.settings, _get_formats(args)
    ).whole_release()
    stored_df = reload_year(raw_df, args.warehouse, args.year, args.settings)
    return control_totals(stored_df, YEAR).orderBy(YEAR)


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a Parquet feed of corrections into the fact table."""
    stored_df = merge_revisions(
        spark.read.parquet(args.feed), args.warehouse, args.settings
    )
    return control_totals(stored_df, YEAR).orderBy(YEAR)


def _manifest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fingerprint the files in a folder and flag exact duplicates."""
    return folder_manifest(spark, args.folder)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the fact table and the five views."""
    args.warehouse.open(spark, args.settings, args.year or ())
    return spark.sql(args.statement)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis on the stored fact table."""
    return run_report(args.name, read_fact(spark, args.warehouse.fact), args.settings)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query with default settings on a folder of input tables."""
    return table_queries()[args.name](spark, args.tables)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that reads from a landing folder."""
    target = StreamTarget(args.target, args.interval, args.partitions)
    if args.job == "workbooks":
        ingest = workbook_ingest.stream_workbook_ingest
        await_queries(
            ingest(spark, args.landing, target, args.settings, **_source_options(args))
        )
    else:
        job, schema = _ROW_STREAMS[args.job]
        stream_df = read_landing_stream(
            spark, args.landing, schema, **_source_options(args)
        )
        await_queries(job(stream_df, target, args.settings))


def _current(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the current snapshot of a streaming job's table."""
    return _CURRENT_TABLES[args.job](spark, StreamTarget(args.target))


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on incoming corrections that breach wait targets met by the published data."""
    target = StreamTarget(args.target, args.interval, args.partitions)
    published_waits = corrections.store_waits_within_target(
        read_fact(spark, args.warehouse.fact),
        target.table("published_waits"),
        args.settings,
    )
    feed = read_landing_stream(
        spark, args.landing, REVISION_SCHEMA, **_source_options(args)
    )
    await_queries(
        corrections.stream_breach_alerts(feed, target, published_waits, args.settings)
    )


def _get_formats(args: Namespace) -> Sequence[str]:
    return [args.format] if args.format else FORMATS


def _source_options(args: Namespace) -> dict[str, int]:
    return {"maxBytesPerTrigger": args.batch_bytes} if args.batch_bytes else {}


def _build_parser() -> ArgumentParser:
    settings, warehouse, release, output, stream = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    settings.add_argument(
        "--settings",
        type=Settings.from_toml,
        default=DEFAULTS,
        help="TOML file of settings",
    )
    warehouse.add_argument("--warehouse", required=True, help="its root folder")
    warehouse.add_argument(
        "--database", help="also keep the table and views here in the catalog"
    )
    release.add_argument("source", help="file or folder that holds the raw release")
    release.add_argument(
        "--format", choices=FORMATS, help="read only the files of this kind"
    )
    output.add_argument(
        "--output", help="store the whole result as Parquet in this new folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    stream.add_argument("--landing", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--target", required=True, help="folder for the job's tables and progress"
    )
    stream.add_argument(
        "--interval", help="poll this often, e.g. '5 minutes', instead of stopping"
    )
    stream.add_argument(
        "--partitions", type=int, help="of the job's state; fixed at first start"
    )
    stream.add_argument(
        "--batch-bytes", type=int, help="defer files beyond this to later batches"
    )

    parser = ArgumentParser(prog="waitscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    common = (settings, warehouse)
    add_command("build", _build, *common).add_argument("folder")
    for name in ("publish", "refresh"):
        publish = add_command(name, _publish, *common, release, output)
        publish.add_argument("--name", help="name to archive the release under")
        publish.add_argument(
            "--prior", help="release to compare it with, if not the last one"
        )
    add_command("log", _log, warehouse, output)
    add_command("resume", _resume, *common, output)
    add_command("reload-year", _reload_year, *common, release, output).add_argument(
        "year", type=int
    )
    add_command("merge", _merge, *common, output).add_argument("feed")
    add_command("manifest", _manifest, output).add_argument("folder")
    sql = add_command("sql", _sql, *common, output)
    sql.add_argument("statement")
    sql.add_argument(
        "--year", type=int, action="append", help="read only this fiscal year's rows"
    )
    add_command("report", _report, *common, output).add_argument(
        "name", choices=FACT_REPORTS, metavar="name"
    )
    query = add_command("query", _query, output)
    query.add_argument("name", choices=table_queries(), metavar="name")
    query.add_argument("--tables", required=True, help="folder of the input tables")
    streaming = add_command("stream", _stream, settings, stream)
    streaming.add_argument("job", choices=("workbooks", *_ROW_STREAMS))
    current = add_command("current", _current, output)
    current.add_argument("job", choices=_CURRENT_TABLES)
    current.add_argument("--target", required=True, help="folder of the job's tables")
    add_command("alerts", _alerts, *common, stream)
    return parser
