"""Helpers for building the SQL expressions shared across jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type of all reported totals.
TOTAL_TYPE = "decimal(28,2)"

# Interval from the start of a report day to its filing at 02:00 the next day.
FILING_DELAY = "INTERVAL 26 HOURS"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def to_money(expression: str) -> str:
    """Return SQL that casts an amount to `TOTAL_TYPE`, treating null as zero."""
    return f"CAST(coalesce({expression}, 0) AS {TOTAL_TYPE})"


def sum_amount(amount: str, where: str | None = None) -> str:
    """Return SQL that sums an amount, optionally filtered by `where`. An empty sum is zero."""
    return to_money(
        f"sum({amount}) FILTER (WHERE {where})" if where else f"sum({amount})"
    )


def net_amount(credit: str, *debits: str) -> str:
    """Return SQL that subtracts the debits from the credit, treating nulls as zero."""
    return " - ".join(f"coalesce({amount}, 0)" for amount in (credit, *debits))


def local_time_literal(timestamp: datetime) -> str:
    """Return a SQL literal for a business-local time, independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def filing_time(day: str) -> str:
    """Return SQL for the time at which a day is filed and therefore closed."""
    return f"(CAST({day} AS timestamp_ntz) + {FILING_DELAY})"
