"""Detect groups that are too large for one task, so only those incur the cost of skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakefile.runtime import checkpoint_to_storage

# Spark config key for the maximum number of rows of one group that a task may process.
MAX_GROUP_ROWS_KEY = "spark.stakefile.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 25_000


def max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS))
    )


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the `keys` of groups over the configured row limit, or None if there are none."""
    large_groups = df.groupBy(*keys).count().filter(f"count > {max_group_rows(df)}")
    return broadcast_if_small(checkpoint_to_storage(large_groups.select(*keys)))


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return `df`, with a broadcast hint if it fits the broadcast threshold, or None if it is empty.

    Spark does not know the size of a checkpoint until it has shuffled both sides of the join. A
    table over the threshold uses a shuffle join, where adaptive execution splits skewed partitions.
    """
    size_bytes = estimate_size_bytes(df)
    if not size_bytes:
        return None
    return F.broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` in bytes from its JSON encoding, which tends to overestimate."""
    return df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return (
        size_bytes
        <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )


def split_by_group_size(
    df: DataFrame, large_groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (small-group rows, large-group rows) using the result of `find_large_groups`."""
    join_condition = F.expr(
        " AND ".join(f"{key} <=> _large_{key}" for key in large_groups.columns)
    )
    large_keys = large_groups.toDF(*(f"_large_{key}" for key in large_groups.columns))
    return df.join(large_keys, join_condition, "left_anti"), df.join(
        large_keys, join_condition, "left_semi"
    )
