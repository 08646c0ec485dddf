"""Detect stale filings from warehouse load timestamps, without comparing values."""

from pyspark.sql import DataFrame

from stakefile.archive.inventory import REPORT_KEY_COLUMNS, select_report_files
from stakefile.functions import layout
from stakefile.functions.sql import local_time_literal, to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.operators.per_file import map_files
from stakefile.reports.activity import ACCOUNT_KEYS
from stakefile.sources.warehouse import Warehouse, filter_by_report_date
from stakefile.sources.xml_files import read_envelope

_TABLES = (
    "casino_kpi",
    "sports_kpi",
    "cashier",
    "player_dim",
    "player_profile",
    "report_archive",
)


def find_stale_filings(warehouse: Warehouse) -> DataFrame:
    """Return the filed reports and days that may need refiling, with the first matching `reason`:

    - `no_whole_file`: all of the day's files are corrupt or empty, so none counts as a filing.
    - `late_rows`: a source row was loaded after the last intact file was written. Balances carry
      forward, so a late cashier row also affects the activity reports of later days.
    - `new_account`: an account was first loaded after that file was written. Every activity report
      lists all accounts, regardless of the dates of their rows.
    """
    casino_kpi, sports_kpi, cashier, player_dim, player_profile, archive = (
        warehouse.open(*_TABLES)
    )
    sources = {
        layout.CASINO: filter_by_report_date(casino_kpi),
        layout.FIXED_ODDS: filter_by_report_date(sports_kpi),
        layout.ACTIVITY: filter_by_report_date(cashier),
        layout.REGISTRATION: _get_registration_load_times(player_dim, player_profile),
    }
    load_times = (
        df.selectExpr(f"'{folder}' AS folder", "report_date", "loaded_at")
        for folder, df in sources.items()
    )
    running_max_load = "max(own_load) OVER (PARTITION BY folder ORDER BY report_date)"
    files = map_files(
        select_report_files(archive),
        read_envelope,
        ["content"],
        "status string",
        [*REPORT_KEY_COLUMNS, "modified_at"],
    )
    last_filed_at = "max(modified_at) FILTER (WHERE status IN ('readable', 'legacy'))"
    is_activity = f"folder = '{layout.ACTIVITY}'"
    return (
        union_all(files, *load_times)
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(
            *to_aliased_columns(
                file_cnt="count(status)",
                last_filed_at=last_filed_at,
                own_load="max(loaded_at)",
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                row_load=f"IF({is_activity}, {running_max_load}, own_load)",
                account_load=f"IF({is_activity}, {_get_latest_account_load_time(cashier)}, NULL)",
            ),
        )
        .filter("file_cnt > 0")
        .selectExpr(
            *REPORT_KEY_COLUMNS,
            "last_filed_at",
            "greatest(row_load, account_load) AS last_loaded_at",
            """CASE WHEN last_filed_at IS NULL THEN 'no_whole_file'
                    WHEN row_load > last_filed_at THEN 'late_rows'
                    WHEN account_load > last_filed_at THEN 'new_account' END AS reason""",
        )
        .filter("reason IS NOT NULL")
    )


def _get_latest_account_load_time(cashier: DataFrame) -> str:
    """Return a SQL literal for the time the newest account was first loaded into `cashier`."""
    accounts = cashier.groupBy(*ACCOUNT_KEYS).agg(
        *to_aliased_columns(first_load="min(loaded_at)")
    )
    (latest_first_load,) = accounts.selectExpr("max(first_load)").first()
    return local_time_literal(latest_first_load) if latest_first_load else "NULL"


def _get_registration_load_times(
    player_dim: DataFrame, player_profile: DataFrame
) -> DataFrame:
    """Return the latest load time of the registration and phone rows, per day and new player."""
    phone_load_times = player_profile.groupBy("profile_id").agg(
        *to_aliased_columns(phone_load="max(loaded_at)")
    )
    return (
        filter_by_report_date(player_dim, column="registration_date")
        .groupBy("report_date", "profile_id")
        .agg(*to_aliased_columns(own_load="max(loaded_at)"))
        .join(phone_load_times, "profile_id", "left")
        .selectExpr("report_date", "greatest(own_load, phone_load) AS loaded_at")
    )
