"""Run the jobs from a shell or a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import QUERIES
from tallyhouse.operators.rates import FALLBACK_RATE
from tallyhouse.plans import corrections, incremental
from tallyhouse.plans.etl import run_etl
from tallyhouse.plans.inputs import load_matching_fact_inputs
from tallyhouse.plans.reporting import build_dashboard_view, refresh_dashboard
from tallyhouse.reports.dashboard import MIN_CATEGORIES, MAX_CATEGORIES
from tallyhouse.session import build_session, temporary_settings
from tallyhouse.sources import tables
from tallyhouse.sources.csv_lines import BadExportError
from tallyhouse.sources.review_drops import SMALL_FILE_SETTINGS
from tallyhouse.sources.warehouse import MissingTableError, Warehouse
from tallyhouse.streaming import runner
from tallyhouse.streaming.jobs import JOBS

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:28} {query.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options)
    except (FileNotFoundError, BadExportError, MissingTableError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries that can be run by name.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    etl_parser = add_command("etl", _run_etl, "csv_dir", "warehouse")
    rate_group = etl_parser.add_mutually_exclusive_group()
    rate_group.add_argument(
        "--rate", type=float, default=FALLBACK_RATE, help="dollars per real"
    )
    rate_group.add_argument(
        "--rate-pages", help="Parquet of converter pages; the newest sets the rate"
    )
    etl_parser.add_argument(
        "--run-id", help="give a stopped run's id again to skip its finished stages"
    )
    etl_parser.add_argument(
        "--export", nargs=2, action="append", default=[], metavar=("TABLE", "FILE")
    )
    etl_parser.add_argument(
        "--extra-columns", action="store_true", help="of orders and items: keep them"
    )
    add_command("dashboard", _run_dashboard, "warehouse")
    report_parser = add_command("report", _run_report, "warehouse")
    report_parser.add_argument(
        "names", nargs="*", help="of dashboard reports; without any, all eight"
    )
    report_parser.add_argument("--year", type=int, help="of the monthly reports")
    category_limits = range(MIN_CATEGORIES, MAX_CATEGORIES + 1)
    report_parser.add_argument(
        "--categories", type=int, default=10, choices=category_limits, metavar="N"
    )
    add_command("apply-updates", _apply_updates, "warehouse", "updates")
    add_command("apply-reviews", _apply_reviews, "warehouse", "review_files")
    export_parser = add_command("apply-export", _apply_export, "warehouse")
    export_parser.add_argument(
        "table", choices=[table.name for table in corrections.JOIN_KEYS]
    )
    export_parser.add_argument(
        "corrected", help="the whole corrected table, as Parquet"
    )
    add_command("restate", _restate_year, "warehouse", "rate_pages").add_argument(
        "year", type=int
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=JOBS)
    stream_parser.add_argument(
        "landing_dir", help="holds one folder per feed, named after its table"
    )
    stream_parser.add_argument("warehouse")
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every '30 seconds', say"
    )
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    return parser


def _read_parquet(spark: SparkSession, path: str, table: tables.Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(path)


def _run_etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV exports, rebuild the fact table and export it."""
    rate = options.rate
    if options.rate_pages:
        rate = _read_parquet(spark, options.rate_pages, tables.RATE_PAGES)
    paths = options.csv_dir, options.warehouse
    etl_kwargs = {"extra_columns": options.extra_columns, "run_id": options.run_id}
    run_etl(spark, *paths, rate, export_names=dict(options.export), **etl_kwargs)


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store and print the eight dashboard reports."""
    for name, report in refresh_dashboard(Warehouse(spark, options.warehouse)).items():
        print(name)
        report.show(50, truncate=False)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print reports from the stored fact table for a given year and category limit."""
    reports = build_dashboard_view(
        Warehouse(spark, options.warehouse), options.year, options.categories
    )
    if unknown := set(options.names) - reports.keys():
        raise SystemExit(
            f"no report {', '.join(unknown)}; choose from {', '.join(reports)}"
        )
    for name in options.names or reports:
        print(name)
        reports[name].show(50, truncate=False)


def _apply_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace one raw table and recompute the fact rows of the affected orders."""
    (table,) = (table for table in corrections.JOIN_KEYS if table.name == options.table)
    corrected = spark.read.parquet(options.corrected)
    corrections.apply_corrected_table(
        Warehouse(spark, options.warehouse), table, corrected
    )


def _apply_updates(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a Parquet batch of order updates to the stored fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    updates = _read_parquet(spark, options.updates, tables.ORDER_UPDATES)
    incremental.refresh_facts(warehouse, load_matching_fact_inputs(warehouse), updates)


def _apply_reviews(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a Parquet batch of review files to the stored fact table's scores."""
    warehouse = Warehouse(spark, options.warehouse)
    review_files = _read_parquet(spark, options.review_files, tables.REVIEW_FILES)
    incremental.refresh_scores(
        warehouse, warehouse.read_or_empty(tables.REVIEWS), review_files
    )


def _restate_year(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restate one year of the stored fact table at that year's closing exchange rate."""
    rate_pages = _read_parquet(spark, options.rate_pages, tables.RATE_PAGES)
    incremental.restate_year(
        Warehouse(spark, options.warehouse), rate_pages, options.year
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up with the files that have landed."""
    with temporary_settings(spark, SMALL_FILE_SETTINGS):
        warehouse = Warehouse(spark, options.warehouse)
        writers = JOBS[options.job].writers(options.landing_dir, warehouse, warehouse)
        if options.every:
            runner.start(spark, writers, processingTime=options.every)
            spark.streams.awaitAnyTermination()
        else:
            runner.run_available_now(spark, writers)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a warehouse or any folder of Parquet tables."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(50, truncate=False)
