"""Load-time watermarks that track the progress of incremental loads."""

from __future__ import annotations

from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from stakefile.functions.sql import local_time_literal, to_aliased_columns
from stakefile.sinks.tables import Table


class Watermark(NamedTuple):
    """The load time up to which a table has processed its source.

    A caller-supplied cutoff is closed: all its rows are assumed to have arrived. A watermark taken
    from the source's latest load time is open, as more rows with that timestamp may still arrive.
    `open_cnt` then counts those seen so far, and a run that finds more rereads them all.
    """

    time: datetime = datetime.min
    open_cnt: int = 0

    @classmethod
    def of(cls, table: Table) -> Watermark:
        loaded_through = table.progress.get("loaded_through", str(datetime.min))
        return cls(
            datetime.fromisoformat(loaded_through), table.progress.get("open_cnt", 0)
        )

    @property
    def progress(self) -> dict[str, Any]:
        return {"loaded_through": str(self.time), "open_cnt": self.open_cnt}

    def advanced(self, source: DataFrame, through: datetime | None = None) -> Watermark:
        """Return the watermark advanced to `through` or the latest row. It never moves backwards."""
        if through:
            return self if through < self.time else Watermark(through)
        counts_by_time = self._unsettled(source).groupBy("loaded_at").count()
        (latest,) = counts_by_time.agg(
            *to_aliased_columns(latest="max(struct(loaded_at, count))")
        ).first()
        return max(self, Watermark(*latest)) if latest else self

    def rows_up_to(self, end: Watermark, source: DataFrame) -> DataFrame:
        """Return the source rows to process between this watermark and `end`."""
        return self._unsettled(source).filter(
            f"loaded_at <= {local_time_literal(end.time)}"
        )

    def closed_if_complete(self, source: DataFrame) -> Watermark:
        """Return a closed watermark if no more rows arrived at its timestamp, to avoid a reread."""
        boundary_rows = source.filter(f"loaded_at = {local_time_literal(self.time)}")
        return (
            self
            if self.open_cnt and boundary_rows.count() > self.open_cnt
            else Watermark(self.time)
        )

    def _unsettled(self, source: DataFrame) -> DataFrame:
        comparison = ">=" if self.open_cnt or self == Watermark() else ">"
        return source.filter(f"loaded_at {comparison} {local_time_literal(self.time)}")


def get_next_run_no(table: Table) -> int:
    return table.progress.get("run_no", 0) + 1
