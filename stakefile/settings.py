"""Operator profile and reporting date range."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Profile:
    """The licence holder's details, included in every report."""

    operator: str = "ExampleOperator"
    brand: str = "ExampleBrand"
    currency: str = "UGX"
    country: str = "UG"

    def __post_init__(self) -> None:
        if not self.operator.strip() or not self.brand.strip():
            raise ValueError("operator and brand must not be empty")
        if not re.fullmatch("[A-Z]{3}", self.currency):
            raise ValueError(
                f"currency must be a three-letter ISO code, not {self.currency!r}"
            )
        if not re.fullmatch("[A-Z]{2}", self.country):
            raise ValueError(
                f"country must be a two-letter ISO code, not {self.country!r}"
            )


@dataclass(frozen=True)
class Days:
    """An inclusive date range."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the last day {self.last} lies before the first day {self.first}"
            )

    @classmethod
    def single(cls, day: date) -> Days:
        return cls(day, day)

    @classmethod
    def parse(cls, text: str) -> Days:
        """Parse a single date (`2024-01-15`) or a date range (`2024-01-09..2024-01-15`)."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @classmethod
    def yesterday(cls, run_time: datetime) -> Days:
        """Return the day before `run_time`, which is the report date of a nightly run."""
        return cls.single(run_time.date() - timedelta(days=1))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=n) for n in range(len(self)))

    def cover(self, column: str) -> Column:
        """Build a range filter on a date or local timestamp that supports predicate pushdown."""
        end = self.last + timedelta(days=1)
        return F.expr(f"{column} >= DATE '{self.first}' AND {column} < DATE '{end}'")
