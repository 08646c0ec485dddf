"""Build the calendar of due reports and expand date spans into daily rows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession


def build_calendar(
    spark: SparkSession, days: Iterable[date], folders: Iterable[str]
) -> DataFrame:
    """Return one row per `folder` and `report_date`, used to keep empty reports in a result."""
    folder_literals = ", ".join(map(repr, folders))
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    folders_df = spark.sql(f"SELECT explode(array({folder_literals})) AS folder")
    return folders_df.selectExpr(
        "folder", f"explode(array({date_literals})) AS report_date"
    )


def explode_date_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per `report_date` from `first_day` to `last_day` inclusive."""
    return spans.selectExpr(
        "explode(sequence(first_day, last_day)) AS report_date",
        "* EXCEPT (first_day, last_day)",
    )
