"""Replay historical data through a streaming job to backfill its initial state."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from stakefile.functions.sql import local_time_literal, to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.runtime import gather_results
from stakefile.sources.warehouse import Warehouse
from stakefile.storage import SharedPath
from stakefile.streaming.job import StreamJob

MAX_BATCH_ROWS = 100_000_000


def replay(
    job: StreamJob,
    warehouse: Warehouse,
    deliveries: int = 3,
    max_batch_rows: int = MAX_BATCH_ROWS,
) -> None:
    """Copy all source rows to the job's landing directories, unchanged and in arrival order.

    Rows are split into `deliveries` batches of similar size, or more if needed to keep each near
    `max_batch_rows`. After each delivery, the job resumes from its checkpoint, catches up and stops.
    An interrupted replay resumes where it left off and never delivers a row twice.
    """
    history_path = SharedPath(job.spark, job.root) / "history"
    if history_path.exists():
        job.catch_up()
    else:
        source_dfs = warehouse.open(*job.sources)
        staging_path = history_path.draft()
        deliveries = max(
            deliveries, math.ceil(union_all(*source_dfs).count() / max_batch_rows)
        )
        _split_into_deliveries(job, source_dfs, deliveries, staging_path.uri)
        staging_path.move_to(history_path)

    for delivery_id in sorted(
        {int(path.rpartition("=")[2]) for path in history_path.glob("*/delivery=*")}
    ):
        for path in history_path.glob(f"*/delivery={delivery_id}"):
            landing_path = SharedPath(job.spark, job.inbox(path.partition("/")[0]))
            (history_path / path).move_to(landing_path / f"history-{delivery_id}")
        job.catch_up()


def _split_into_deliveries(
    job: StreamJob, source_dfs: list[DataFrame], deliveries: int, output_dir: str
) -> None:
    """Write each source table in a single pass, partitioned by delivery."""
    bounds = _get_quantile_literals(union_all(*source_dfs), job.arrival, deliveries)
    delivery_sql = (
        f"size(filter(array({', '.join(bounds)}), bound -> {job.arrival} > bound))"
    )

    def write_source(source: str, df: DataFrame) -> None:
        with_delivery_df = df.selectExpr("*", f"{delivery_sql} AS delivery")
        with_delivery_df.write.partitionBy("delivery").parquet(f"{output_dir}/{source}")

    gather_results(
        job.spark,
        *(partial(write_source, *args) for args in zip(job.sources, source_dfs)),
    )


def _get_quantile_literals(
    df: DataFrame, time_column: str, num_splits: int
) -> list[str]:
    """Return SQL timestamp literals that divide the rows into `num_splits` similarly sized ranges."""
    if num_splits < 2:
        return []
    fractions = ", ".join(str(n / num_splits) for n in range(1, num_splits))
    quantiles_sql = (
        f"percentile_approx({time_column}, array({fractions}), {30 * num_splits})"
    )
    return [
        local_time_literal(bound)
        for bound in df.agg(*to_aliased_columns(bounds=quantiles_sql)).first().bounds
        or []
    ]
