"""Aggregations that combine on the map side, so no single task has to hold a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def aggregate_with_player_counts(
    df: DataFrame,
    keys: Sequence[str],
    count_conditions: Mapping[str, str],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Compute exact distinct counts of `profile_id` alongside regular aggregates.

    `count_conditions` maps each count column to a condition that at least one of a player's rows
    must meet. `aggregates` maps other output columns to SQL aggregates, which must ignore rows
    whose inputs are all null.

    Only the keys, the player id and one flag per count are shuffled at player grain.
    `count(DISTINCT ...)` would also shuffle every amount at that grain, and would duplicate the
    rows once per count.
    """
    player_flags = (
        df.filter("profile_id IS NOT NULL")
        .groupBy(*keys, "profile_id")
        .agg(
            *to_aliased_columns(
                **{
                    name: f"bool_or({condition})"
                    for name, condition in count_conditions.items()
                }
            )
        )
        .drop("profile_id")
    )
    counts = {name: f"count_if({name})" for name in count_conditions}
    return (
        union_all(df, player_flags)
        .groupBy(*keys)
        .agg(*to_aliased_columns(**counts, **aggregates))
    )


def first_non_null_sql(column: str, order: str) -> str:
    """Return a SQL aggregate for the first non-null value by `order`; ties pick the smallest value."""
    sort_struct = f"named_struct('place', {order}, 'value', {column})"
    return f"min(IF({column} IS NOT NULL, {sort_struct}, NULL)).value"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: str, limit: int, weight: str
) -> DataFrame:
    """Return each group's top `limit` rows with their rank (`place`) and the total `group_weight`.

    Spark applies the limit in each map task before the shuffle, so no task sees a whole group.
    `order` is a SQL sort specification and must not produce ties.
    """
    partition_by = ", ".join(keys)
    group_weights = df.groupBy(*keys).agg(
        *to_aliased_columns(group_weight=f"sum({weight})")
    )
    return (
        df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order}) AS place",
        )
        .filter(f"place <= {limit}")
        .join(
            group_weights.toDF(*(f"_{key}" for key in keys), "group_weight"),
            F.expr(" AND ".join(f"{key} <=> _{key}" for key in keys)),
        )
        .select(*df.columns, "place", "group_weight")
    )
