"""Read the operator's warehouse tables, validating them against their declared schemas first."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.sql import local_time_literal
from stakefile.runtime import gather_results
from stakefile.settings import Days
from stakefile.sinks.tables import Table
from stakefile.storage import SharedPath

MONEY_TYPE = "decimal(18,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Timestamps are in the business's local time. `loaded_at` is the ingestion time and is never null;
# all other columns are nullable, and duplicate keys and rows are possible.
WAREHOUSE_SCHEMAS: dict[str, dict[str, str]] = {
    "casino_kpi": {
        "summary_date": "date",
        "profile_id": "bigint",
        "game_name": "string",
        "free_bet_qty": "bigint",
        "total_bet_qty": "bigint",
        "total_bet_amt": MONEY_TYPE,
        "total_payout": MONEY_TYPE,
        "withheld_tax_amt": MONEY_TYPE,
        "cancelled_bet_amt": MONEY_TYPE,
        "ggr": MONEY_TYPE,
        "loaded_at": TIMESTAMP_TYPE,
    },
    "sports_kpi": {
        "summary_date": "date",
        "profile_id": "bigint",
        "total_bet_qty": "bigint",
        "total_to": MONEY_TYPE,
        "free_to": MONEY_TYPE,
        "cancelled_to": MONEY_TYPE,
        "total_payout": MONEY_TYPE,
        "withheld_tax": MONEY_TYPE,
        "cash_to": MONEY_TYPE,
        "cash_payout": MONEY_TYPE,
        "total_bonus_to": MONEY_TYPE,
        "bonus_payout": MONEY_TYPE,
        "ggr": MONEY_TYPE,
        "loaded_at": TIMESTAMP_TYPE,
    },
    "bet": {"bet_id": "bigint", "created": TIMESTAMP_TYPE, "loaded_at": TIMESTAMP_TYPE},
    "bet_slip": {
        "bet_id": "bigint",
        "total_games": "bigint",
        "loaded_at": TIMESTAMP_TYPE,
    },
    "cashier": {
        "summary_date": "date",
        "profile_id": "bigint",
        "payment_method": "string",
        "deposit_amt": MONEY_TYPE,
        "withdrawal_amt": MONEY_TYPE,
        "loaded_at": TIMESTAMP_TYPE,
    },
    "player_dim": {
        "profile_id": "bigint",
        "registration_date": TIMESTAMP_TYPE,
        "loaded_at": TIMESTAMP_TYPE,
    },
    "player_profile": {
        "profile_id": "bigint",
        "msisdn": "string",
        "loaded_at": TIMESTAMP_TYPE,
    },
}

# One row per file from previous filings. No column is nullable and `path` is unique.
ARCHIVE_SCHEMA = {"path": "string", "modified_at": TIMESTAMP_TYPE, "content": "binary"}

SCHEMAS = {**WAREHOUSE_SCHEMAS, "report_archive": ARCHIVE_SCHEMA}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def enforce_schema(
    df: DataFrame, table: str, optional_cols: Collection[str] = ()
) -> DataFrame:
    """Validate and select the declared columns, so a missing one is not silently read as null."""
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    expected = {
        c: dtype
        for c, dtype in SCHEMAS[table].items()
        if c in actual or c not in optional_cols
    }
    errors = [
        (
            f"{name} is {actual[name]}, not {dtype}"
            if name in actual
            else f"{name} is missing"
        )
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table} does not match its schema: {'; '.join(errors)}")
    return df.selectExpr(*expected)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the extracted `Table` at `<data_dir>/<table>`, or else `<data_dir>/<table>.parquet`."""
    path = f"{data_dir}/{table}"
    if Table.exists(spark, path):
        return Table(spark, path, get_schema_ddl(table)).read()
    return enforce_schema(spark.read.parquet(f"{path}.parquet"), table)


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    path = f"{data_dir}/{table}"
    return Table.exists(spark, path) or SharedPath(spark, f"{path}.parquet").exists()


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return Warehouse.from_parquet(spark, data_dir).open(*tables)


def filter_by_report_date(
    df: DataFrame, days: Days | None = None, column: str = "summary_date"
) -> DataFrame:
    """Filter `column` to `days` (or to non-null values) and add its date as `report_date`."""
    filtered = df.filter(days.cover(column) if days else f"{column} IS NOT NULL")
    return filtered.selectExpr(f"CAST({column} AS date) AS report_date", "*")


class Warehouse:
    """A storage-agnostic catalog of tables by name. Each table is opened once and reused."""

    def __init__(self, spark: SparkSession, reader: Callable[[str], DataFrame]) -> None:
        self.spark = spark
        self._read = reader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        return cls(spark, lambda table: read_table(spark, data_dir, table))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._read(table)
        return self._opened[table]

    def open(self, *tables: str) -> list[DataFrame]:
        """Open tables concurrently. A missing table or schema mismatch fails before any write."""
        unopened = set(tables) - set(self._opened)
        gather_results(
            self.spark, *(partial(self.__getitem__, table) for table in unopened)
        )
        return [self[table] for table in tables]

    def as_of(self, cutoff: datetime) -> Warehouse:
        """Return a point-in-time view that excludes rows loaded after `cutoff`."""
        predicate = f"loaded_at <= {local_time_literal(cutoff)}"
        return Warehouse(self.spark, lambda table: self[table].filter(predicate))
