"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakefile.operators.joins import lookup_join
from stakefile.operators.skew import fits_broadcast, estimate_size_bytes
from stakefile.runtime import new_output_path, get_task_count

_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 20


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Like `checkpoint_to_storage`, but large columns are compressed and can be pruned on read.
    """
    path = new_output_path(df.sparkSession, purpose)
    df.write.option("parquet.block.size", 32 << 20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_settings(df: DataFrame, settings: DataFrame, key: str) -> DataFrame:
    """Left-join a checkpointed table with one row per `key`, such as a language or a source.

    The table is broadcast if its estimated size fits, which avoids shuffling the texts. Otherwise
    this falls back to a shuffle join that salts the hot keys.
    """
    if fits_broadcast(settings.sparkSession, estimate_size_bytes(settings)):
        return df.join(F.broadcast(settings), key, "left")
    return lookup_join(df, settings, key)


def compute_range_bounds(df: DataFrame, column: str, weight: str = "1") -> list[int]:
    """Return bounds that split a bigint column into a few ranges of similar `weight` per task."""
    sample_size = (
        _SAMPLES_PER_BLOCK * _BLOCKS_PER_TASK * get_task_count(df.sparkSession)
    )
    values = df.selectExpr(column, f"{weight} AS weight").dropna()
    (total_weight,) = values.selectExpr("coalesce(sum(weight), 0)").first()
    sample = values.filter(
        f"rand(0) * {total_weight} < {sample_size}D * weight"
    ).collect()
    return sorted({value for value, _ in sorted(sample)[::_SAMPLES_PER_BLOCK]})


def assign_range_block(column: str, bounds: list[int]) -> Column:
    """Return the number of sorted `bounds` below the column's value, using binary search."""
    bounds_expr = (
        f"CAST(array({', '.join(f'{bound}L' for bound in bounds)}) AS array<bigint>)"
    )
    steps = ", ".join(str(1 << bit) for bit in range(len(bounds).bit_length(), -1, -1))
    advance_expr = (
        f"IF(get({bounds_expr}, below + step - 1) < {column}, below + step, below)"
    )
    return F.expr(f"aggregate(array({steps}), 0, (below, step) -> {advance_expr})")
