"""Normalize casino and sportsbook play to a common schema."""

from pyspark.sql import DataFrame, SparkSession

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.sources.warehouse import read_tables

PLAY_TABLES = ("casino_kpi", "sports_kpi")
PLAYER_DAY_KEYS = ("profile_id", "summary_date")
MONTH = "trunc(summary_date, 'month')"

# Maps each output amount column to its source columns in `casino_kpi` and `sports_kpi`.
AMOUNT_COLUMNS = {
    "stake_amt": ("total_bet_amt", "total_to"),
    "win_amt": ("total_payout", "total_payout"),
    "refund_amt": ("cancelled_bet_amt", "cancelled_to"),
    "tax_amt": ("withheld_tax_amt", "withheld_tax"),
    "revenue_amt": ("ggr", "ggr"),
}


def union_play_tables(casino_kpi: DataFrame, sports_kpi: DataFrame) -> DataFrame:
    """Union both tables and add a `product` column. `game_name` is null for sports rows."""
    common_columns = [*PLAYER_DAY_KEYS, "total_bet_qty"]
    casino_columns = {name: columns[0] for name, columns in AMOUNT_COLUMNS.items()}
    sports_columns = {name: columns[1] for name, columns in AMOUNT_COLUMNS.items()}
    return union_all(
        casino_kpi.select(
            *common_columns,
            "game_name",
            *to_aliased_columns(product="'casino'", **casino_columns)
        ),
        sports_kpi.select(
            *common_columns, *to_aliased_columns(product="'sports'", **sports_columns)
        ),
    )


def read_tables_with_play(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Return the named tables, followed by the result of `union_play_tables`."""
    *requested_dfs, casino_kpi, sports_kpi = read_tables(
        spark, data_dir, *table_names, *PLAY_TABLES
    )
    return [*requested_dfs, union_play_tables(casino_kpi, sports_kpi)]


def drop_null_player_day_keys(df: DataFrame) -> DataFrame:
    return df.filter("profile_id IS NOT NULL AND summary_date IS NOT NULL")
