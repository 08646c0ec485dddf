"""CLI command handlers. Each receives arguments that have already been validated."""

from __future__ import annotations

import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakefile.loads.cashier import BalanceSnapshot
from stakefile.loads.casino import LatestCasinoKpi, StoredCasinoSummary
from stakefile.loads.extract import extract_table
from stakefile.plans.delivery import deliver
from stakefile.plans.filing import Filer
from stakefile.queries import QUERIES
from stakefile.reports.catalog import REPORTS
from stakefile.sinks.files import FileTree
from stakefile.sinks.upload import DropFolder, HttpEndpoint
from stakefile.sources.folders import ARCHIVE_WRITE_OPTIONS, read_archive
from stakefile.sources.jdbc import Database
from stakefile.sources.sql_text import run_sql
from stakefile.sources.warehouse import Warehouse, has_table, read_table
from stakefile.storage import SharedPath
from stakefile.streaming.archive import ArchiveMonitor
from stakefile.streaming.balances import AccountBalances
from stakefile.streaming.bets import GamesPlayed, HourlyBets
from stakefile.streaming.casino import CasinoSummary
from stakefile.streaming.daily_close import DailyClose
from stakefile.streaming.registrations import Registrations
from stakefile.streaming.replay import replay

log = logging.getLogger(__name__)

MATERIALIZED_TABLES = {
    "balances": BalanceSnapshot,
    "casino-summary": StoredCasinoSummary,
    "current-casino": LatestCasinoKpi,
}
STREAM_JOBS = {
    "account-balances": AccountBalances,
    "archive-monitor": ArchiveMonitor,
    "casino-summary": CasinoSummary,
    "daily-close": DailyClose,
    "games-played": GamesPlayed,
    "hourly-bets": HourlyBets,
    "registrations": Registrations,
}


def file_reports(spark: SparkSession, arguments: Namespace) -> None:
    warehouse = _open_warehouse(spark, arguments)
    has_archive = arguments.input and has_table(
        spark, arguments.input, "report_archive"
    )
    reports = [report for report in REPORTS if report.folder in arguments.reports]
    with _trap_sigterm() as stop_event:
        filer = Filer(
            warehouse,
            arguments.output,
            arguments.run_time,
            arguments.profile,
            archive=warehouse["report_archive"] if has_archive else None,
            max_file_bytes=arguments.max_file_bytes,
            reports_at_once=arguments.reports_at_once,
            should_stop=stop_event.is_set,
            conventions=arguments.conventions,
        )
        filer.file_all(arguments.days, reports, arguments.refile)


def deliver_packages(spark: SparkSession, arguments: Namespace) -> None:
    if arguments.url:
        sender = HttpEndpoint(arguments.url, arguments.headers or {})
    else:
        sender = DropFolder(FileTree(SharedPath(spark, arguments.drop_folder)))
    packages = deliver(
        spark,
        arguments.root,
        arguments.days,
        sender,
        arguments.conventions,
        arguments.schema,
        arguments.connections,
    ).collect()
    for package in packages:
        log.info(
            "%(folder)s %(package_name)s: %(verdict)s, %(status)s", package.asDict()
        )
        if package.reason:
            log.warning("%s", package.reason)
    if not packages:
        raise RuntimeError("the manifest lists no package for these days")
    if any(package.status in ("held_back", "failed") for package in packages):
        raise RuntimeError("some packages were not handed over")


def archive_reports(spark: SparkSession, arguments: Namespace) -> None:
    archive_df = read_archive(spark, arguments.root)
    archive_df.write.options(**ARCHIVE_WRITE_OPTIONS).parquet(arguments.output)


def extract_tables(spark: SparkSession, arguments: Namespace) -> None:
    for table in arguments.tables:
        extract_table(
            spark, Database(**arguments.database), table, f"{arguments.output}/{table}"
        )


def update_table(spark: SparkSession, arguments: Namespace) -> None:
    table = MATERIALIZED_TABLES[arguments.table](spark, arguments.output)
    table.update(_open_warehouse(spark, arguments)[table.source])


def run_stream(spark: SparkSession, arguments: Namespace) -> None:
    job_class = STREAM_JOBS[arguments.job]
    if job_class is Registrations:
        load_profiles = partial(read_table, spark, arguments.input, "player_profile")
        job = Registrations(spark, arguments.output, load_profiles)
    else:
        job = job_class(spark, arguments.output)
    history = Warehouse.from_parquet(spark, arguments.input)
    replay(job, history, deliveries=1, max_batch_rows=arguments.max_batch_rows)
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()


def run_query(spark: SparkSession, arguments: Namespace) -> None:
    _write_or_show(
        QUERIES[arguments.name](spark, arguments.input, **arguments.settings),
        arguments.output,
    )


def run_sql_text(spark: SparkSession, arguments: Namespace) -> None:
    result_df = run_sql(
        _open_warehouse(spark, arguments), arguments.text, dict(arguments.settings)
    )
    _write_or_show(result_df, arguments.output)


def _open_warehouse(spark: SparkSession, arguments: Namespace) -> Warehouse:
    if arguments.input:
        return Warehouse.from_parquet(spark, arguments.input)
    return Database(**arguments.database).warehouse(spark)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


@contextmanager
def _trap_sigterm() -> Iterator[threading.Event]:
    """Set an event on SIGTERM, so a filing can record its completed packages before stopping."""
    stop_event = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: stop_event.set())
    try:
        yield stop_event
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
