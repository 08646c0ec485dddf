"""Running aggregates over groups of any size.

A regular window processes each group in a single task. Here, large groups are range-partitioned
into consecutive blocks. Per-block aggregates provide the value that each block carries over from
the preceding ones, so the window only has to run within each block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.operators.skew import split_by_group_size
from stakefile.runtime import checkpoint_to_storage, get_task_count


class RunningAggregate(NamedTuple):
    """An aggregate of the SQL expression `value` over a group's current and preceding rows."""

    function: Literal["sum", "min", "max"]
    value: str
    include_own_row: bool = True


def assign_blocks(
    df: DataFrame, order: Sequence[str], num_blocks: int | None = None
) -> DataFrame:
    """Add a `block` column that range-partitions the rows by `order` into similarly sized blocks.

    Ties are split by source partition. The range boundaries are sampled and could change on a
    retry, so the result is checkpointed.
    """
    partitioned = df.withColumn("block", F.spark_partition_id()).repartitionByRange(
        num_blocks or get_task_count(df.sparkSession), *order, "block"
    )
    return checkpoint_to_storage(
        partitioned.withColumn("block", F.spark_partition_id())
    )


def assign_large_group_blocks(
    df: DataFrame, large_groups: DataFrame | None, order: Sequence[str]
) -> DataFrame:
    """Add `block` for the groups returned by `find_large_groups`, leaving it null for all others."""
    if large_groups is None:
        return df.withColumn("block", F.lit(None).cast("int"))
    small_group_rows, large_group_rows = split_by_group_size(df, large_groups)
    return union_all(small_group_rows, assign_blocks(large_group_rows, order))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per `keys`, in ascending `order` with nulls first, and drop `block`.

    Within a group, `block` must be either non-decreasing in `order` or entirely null. If it is null
    in all groups, the plan reduces to a single regular window.
    """
    block_keys = [*keys, "block"]
    inputs = df.select(
        "*",
        *to_aliased_columns(**{f"_{name}": agg.value for name, agg in columns.items()}),
    )
    aggregates = {
        f"_{name}": f"{agg.function}(_{name})" for name, agg in columns.items()
    }

    preceding_blocks = _running_window_sql(keys, ["block"], include_own_row=False)
    carry_over = (
        inputs.filter("block IS NOT NULL")
        .groupBy(*block_keys)
        .agg(*to_aliased_columns(**aggregates))
        .select(
            *block_keys,
            *to_aliased_columns(
                **{c: f"{sql} {preceding_blocks}" for c, sql in aggregates.items()}
            ),
        )
        .dropna(how="all", subset=list(aggregates))
    )

    # Add each block's carry-over as an extra row that sorts first, which avoids a join.
    window_exprs = {
        name: f"{aggregates[f'_{name}']} {_running_window_sql(block_keys, ['_given', *order], agg.include_own_row)}"
        for name, agg in columns.items()
    }
    combined = union_all(inputs.withColumn("_given", F.lit(True)), carry_over)
    if not keys:
        # Assign blocks round-robin. Hash partitioning would give some tasks several and others none.
        combined = combined.repartitionById(
            get_task_count(combined.sparkSession), "block"
        )
    return (
        combined.select(*df.columns, "_given", *to_aliased_columns(**window_exprs))
        .filter("_given")
        .drop("_given", "block")
    )


def with_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number by `order` without moving all rows to a single partition."""
    return with_running_aggregates(
        assign_blocks(df, order), [], order, **{name: RunningAggregate("sum", "1")}
    )


def _running_window_sql(
    keys: Sequence[str], order: Sequence[str], include_own_row: bool
) -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    end = "CURRENT ROW" if include_own_row else "1 PRECEDING"
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {end}"
    return f"OVER ({partition}ORDER BY {', '.join(order)} {frame})"
