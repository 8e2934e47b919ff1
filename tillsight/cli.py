"""The command line: one subcommand for each job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight import queries
from tillsight.errors import SettingsError, TillsightError
from tillsight.functions.amounts import money_as_double
from tillsight.operators.views import Selection
from tillsight.plans import runner
from tillsight.plans.call_lists import merge_scoring_runs
from tillsight.plans.clean_stage import column_report
from tillsight.plans.dashboard import Dashboard
from tillsight.plans.increments import run_delivery
from tillsight.plans.models_stage import import_scores, evaluate_external_scores
from tillsight.plans.onboarding import onboard_shops, write_shop_reports
from tillsight.plans.report_stage import (
    summarize_archived_reports,
    summarize_latest_report,
)
from tillsight.session import get_cluster_session, get_local_session
from tillsight.settings import Settings, load_settings
from tillsight.sources.store import Store
from tillsight.streaming import customers, intake, trading
from tillsight.streaming.job import line_stream

STREAM_JOBS = {
    "ingest": intake.Ingest,
    "clean_lines": intake.CleanLines,
    "daily_by_region": trading.DailyByRegion,
    "anomaly_alerts": trading.AnomalyAlerts,
    "concentration_alerts": trading.ConcentrationAlerts,
    "customer_state": customers.CustomerState,
    "winbacks": customers.Winbacks,
}

PREVIEW_ROWS = 20

Command = Callable[[SparkSession, Settings, Namespace], None]


def _store(spark: SparkSession, settings: Settings) -> Store:
    if not settings.output_dir:
        raise SettingsError(
            "Name the output folder with --output or the setting output_dir."
        )
    return Store(spark, settings.output_dir)


def _show(rows: DataFrame, vertical: bool = False) -> None:
    money_as_double(rows).show(PREVIEW_ROWS, truncate=False, vertical=vertical)


def _show_or_save(rows: DataFrame, path: str | None) -> None:
    if path:
        rows.write.parquet(path)
    else:
        _show(rows)


def _build_dashboard(
    spark: SparkSession, settings: Settings, options: Namespace
) -> Dashboard:
    selection = Selection(
        options.first_day,
        options.last_day,
        options.region,
        options.segment,
        options.products,
    )
    return Dashboard(_store(spark, settings), selection, settings)


def run(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Run all stages on the CSV export, or one of them."""
    ran = runner.run(_store(spark, settings), settings, options.stage, options.resume)
    for stage, figures in ran.items():
        print(stage)
        _show(figures.drop("columns"), vertical=True)
        if stage == runner.INGEST:
            _show(column_report(figures))


def deliver(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Take a further CSV delivery into a finished run, without fitting again."""
    settings = replace(settings, source=replace(settings.source, path=options.path))
    store = _store(spark, settings)
    _show(run_delivery(store, settings, options.id))
    _show(summarize_latest_report(store), vertical=True)


def scores(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Rank customers by an outside tool's scores, judge them, and extend the call list history."""
    store = _store(spark, settings)
    delivered = spark.read.parquet(options.path)
    merge_scoring_runs(store, delivered, settings.model)
    evaluate_external_scores(store, delivered, settings)
    _show(import_scores(store, delivered, settings), vertical=True)


def view(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Show one of the dashboard tables of a finished run."""
    _show_or_save(
        getattr(_build_dashboard(spark, settings, options), options.name)(),
        options.save,
    )


def dashboard(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Store all dashboard tables of a finished run in a folder."""
    _show(
        _build_dashboard(spark, settings, options).publish(Store(spark, options.folder))
    )


def reports(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Show what was reported for each period, the latest first."""
    kept = summarize_archived_reports(_store(spark, settings))
    _show_or_save(kept.orderBy(kept.period_end.desc()), options.save)


def calls(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Export the at-risk customers of a finished run as CSV."""
    print(_build_dashboard(spark, settings, options).export_call_list(options.folder))


def onboard(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Ingest and clean the files of many shops."""
    tables = map(
        spark.read.parquet, (options.shop_settings, options.files, options.records)
    )
    _show(onboard_shops(_store(spark, settings), *tables))


def shops(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Report on the latest period of every onboarded shop."""
    shop_settings = spark.read.parquet(options.shop_settings)
    _show(write_shop_reports(_store(spark, settings), shop_settings, settings))


def stream(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Run a streaming job on the files that land in a folder."""
    inputs = {}
    if options.job == "winbacks":
        if not options.scores:
            raise SettingsError("The winbacks job needs --scores.")
        inputs["scores"] = spark.read.parquet(options.scores)
    folder = _store(spark, settings).path(f"stream_{options.job}")
    job = STREAM_JOBS[options.job](spark, folder, settings=settings, **inputs)
    feed = (intake.csv_stream if options.job == "ingest" else line_stream)(
        spark, options.landing
    )
    if options.every:
        job.start(feed, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(feed)
        _show(job.result())


def query(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Answer one of the ready-made questions, which use the default settings."""
    _show_or_save(
        queries.get_queries_by_name()[options.name](spark, options.data_dir),
        options.save,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillsight", description="Retail analytics on Spark.")
    commands = parser.add_subparsers(required=True)

    def add(command: Command, filters: bool = False) -> ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        options.add_argument("--settings", help="a YAML file; see conf/settings.yaml")
        options.add_argument(
            "--output", help="the folder of stored tables, in place of output_dir"
        )
        options.add_argument(
            "--local", action="store_true", help="tune Spark for this machine"
        )
        if filters:
            options.add_argument("--first-day", type=date.fromisoformat)
            options.add_argument("--last-day", type=date.fromisoformat)
            options.add_argument("--region", action="append", default=[])
            options.add_argument("--segment", action="append", default=[])
            options.add_argument(
                "--products", type=int, default=Selection.listed_products
            )
        return options

    options = add(run)
    options.add_argument("--stage", choices=runner.STAGE_NAMES, default=runner.ALL)
    options.add_argument(
        "--resume", action="store_true", help="keep the stages that finished"
    )

    options = add(deliver)
    options.add_argument("path", help="CSV laid out like the export")
    options.add_argument(
        "--id", help="a name that tells it from another with the same content"
    )

    add(scores).add_argument(
        "path", help="Parquet with customer_id, snapshot_date and score"
    )
    add(calls, filters=True).add_argument("folder")
    add(dashboard, filters=True).add_argument("folder")
    add(reports).add_argument(
        "--save", help="write all rows to this new Parquet folder"
    )
    add(shops).add_argument("shop_settings", help="a Parquet table")

    options = add(view, filters=True)
    options.add_argument("name", choices=Dashboard.VIEWS)
    options.add_argument("--save", help="write all rows to this new Parquet folder")

    options = add(onboard)
    for name in ("shop_settings", "files", "records"):
        options.add_argument(name, help="a Parquet table")

    options = add(stream)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "landing", help="CSV files for ingest, Parquet files for the other jobs"
    )
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    options.add_argument("--scores", help="the delivered scores, for winbacks")

    options = add(query)
    options.add_argument(
        "name", choices=sorted(queries.get_queries_by_name()), metavar="name"
    )
    options.add_argument(
        "data_dir", help="a folder with invoice_lines.parquet and other tables"
    )
    options.add_argument("--save", help="write all rows to this new Parquet folder")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    try:
        settings = load_settings(options.settings) if options.settings else Settings()
        settings = replace(settings, output_dir=options.output or settings.output_dir)
        options.command(
            get_local_session() if options.local else get_cluster_session(),
            settings,
            options,
        )
    except TillsightError as error:
        print(f"tillsight: {error}", file=sys.stderr)
        return 1
    return 0
