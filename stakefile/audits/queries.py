"""Audit jobs over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from stakefile.audits import filings, staleness, warehouse
from stakefile.operators.grouping import union_all
from stakefile.sources.warehouse import (
    WAREHOUSE_SCHEMAS,
    Warehouse,
    read_table,
    read_tables,
)


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each warehouse table's schema, then count null keys, duplicates and negative values."""
    tables = zip(read_tables(spark, data_dir, *WAREHOUSE_SCHEMAS), WAREHOUSE_SCHEMAS)
    return union_all(
        *(warehouse.compute_quality_metrics(df, name) for df, name in tables)
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player and bet IDs that have no match in the tables the reports join to."""
    tables = Warehouse.from_parquet(spark, data_dir)
    tables.open(*WAREHOUSE_SCHEMAS)
    return union_all(
        *(warehouse.find_orphan_keys(tables, key) for key in warehouse.FOREIGN_KEYS)
    )


def kpi_identity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows whose revenue or cash/bonus split does not add up."""
    return warehouse.find_kpi_rule_violations(
        *read_tables(spark, data_dir, "casino_kpi", "sports_kpi")
    )


def bet_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's reported bet count with the stored bets and slips."""
    return warehouse.reconcile_bet_counts(
        *read_tables(spark, data_dir, "sports_kpi", "bet", "bet_slip")
    )


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find casino metrics that changed after the nightly run because of late-arriving rows."""
    return warehouse.find_restatements(read_table(spark, data_dir, "casino_kpi"))


def refiling_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that each rerun of a casino report added, removed or changed."""
    return filings.diff_refilings(read_table(spark, data_dir, "report_archive"))


def refiling_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the filed reports and days that are affected by late data and may need refiling."""
    return staleness.find_stale_filings(Warehouse.from_parquet(spark, data_dir))


def filed_vs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stakes in each day's latest casino filing with current warehouse data."""
    tables = read_tables(spark, data_dir, "report_archive", "casino_kpi")
    return filings.reconcile_filed_stakes(*tables)


def registration_filing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag players who were never reported, reported twice or reported on the wrong day."""
    tables = read_tables(spark, data_dir, "report_archive", "player_dim")
    return filings.reconcile_registration_filings(*tables)
