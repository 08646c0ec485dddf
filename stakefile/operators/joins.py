"""Bloom filter and salted joins for inputs of very different sizes or with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns
from stakefile.operators.grouping import union_all
from stakefile.operators.skew import max_group_rows, broadcast_if_small
from stakefile.runtime import checkpoint_to_storage, get_task_count

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 1 << 20
_BLOOM_MATCH_CONDITION = "_set & _bits = _bits"
# A task's limit on output row pairs per key, as a multiple of its limit on input rows per key.
_PAIRS_PER_ROW = 10


def bloom_filter_rows(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter `df` to rows whose `keys` may be in `keys_df`, without shuffling `df`.

    Matching rows are always kept. The Bloom filter has a fixed size, so false positives increase
    with the number of keys. Use it only before a step that tolerates them.
    """
    return (
        _join_bloom_filter(df, keys_df, keys, "inner")
        .filter(_BLOOM_MATCH_CONDITION)
        .select(*df.columns)
    )


def bloom_anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Left anti join `df` to `excluded_df`, shuffling only the rows that match the Bloom filter."""
    probed = _join_bloom_filter(df, excluded_df, [key], "left")
    non_matches = probed.filter(f"NOT coalesce({_BLOOM_MATCH_CONDITION}, false)")
    # Use a left join: the optimizer would push an anti join below the filter and shuffle all rows.
    excluded_keys = excluded_df.selectExpr(key, "true AS _listed")
    false_positives = (
        probed.filter(_BLOOM_MATCH_CONDITION)
        .join(excluded_keys, key, "left")
        .filter("_listed IS NULL")
    )
    return non_matches.select(*df.columns).union(false_positives.select(*df.columns))


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    hash_sql = f"xxhash64({', '.join(keys)})"
    bloom_columns = to_aliased_columns(
        _word=f"pmod({hash_sql}, {FILTER_WORDS})",
        _bits=" | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {n}) & 63))" for n in (32, 40)
        ),
    )
    bloom_filter = (
        keys_df.select(*bloom_columns)
        .groupBy("_word")
        .agg(*to_aliased_columns(_set="bit_or(_bits)"))
    )
    return df.select("*", *bloom_columns).join(F.broadcast(bloom_filter), "_word", how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, row_cnt: str | None = None
) -> DataFrame:
    """Left join `df` to `lookup_df`, which has one row per `key`, salting any skewed keys.

    If `lookup_df` is checkpointed and has a column with the number of `df` rows per key, pass its
    name as `row_cnt` to avoid counting them again.
    """
    key_counts = lookup_df
    if row_cnt is None:
        skewed_keys = df.groupBy(key).count().filter(f"count > {max_group_rows(df)}")
        key_counts = checkpoint_to_storage(skewed_keys)
        row_cnt = "count"
    return join_with_salt_counts(
        df, lookup_df, key, compute_lookup_salt_counts(key_counts, key, row_cnt)
    )


def compute_lookup_salt_counts(
    key_counts: DataFrame, key: str, row_cnt: str
) -> DataFrame | None:
    """Compute salt counts for a many-to-one join from the number of left rows per key."""
    salt_counts = key_counts.selectExpr(
        f"{key} AS _split_key",
        f"ceil({row_cnt} / {max_group_rows(key_counts)}) AS _left_shares",
        "1L AS _right_shares",
    )
    return broadcast_if_small(salt_counts.filter("_left_shares > 1"))


def salted_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on `key`, salting every key with too many input rows or output pairs."""
    return join_with_salt_counts(
        left, right, key, compute_pair_salt_counts(left, right, key)
    )


def compute_pair_salt_counts(
    left: DataFrame, right: DataFrame, key: str
) -> DataFrame | None:
    """Compute salt counts per key and side that limit each bucket's input rows and output pairs."""
    max_rows = max_group_rows(left)
    max_pairs = max_rows * _PAIRS_PER_ROW

    def salt_count_sql(side: str, other_side: str) -> str:
        matches_per_row = f"least(count(on_{other_side}) + 1, {math.isqrt(max_pairs)})"
        return f"ceil(count(on_{side}) / least({max_rows}, {max_pairs} / {matches_per_row}))"

    right_keys = right.filter(f"{key} IS NOT NULL").selectExpr(key, "true AS on_right")
    salt_counts = (
        union_all(left.selectExpr(key, "true AS on_left"), right_keys)
        .groupBy(*to_aliased_columns(_split_key=key))
        .agg(
            *to_aliased_columns(
                _left_shares=salt_count_sql("left", "right"),
                _right_shares=salt_count_sql("right", "left"),
            )
        )
        .filter("_left_shares > 1 OR _right_shares > 1")
    )
    return broadcast_if_small(checkpoint_to_storage(salt_counts))


def join_with_salt_counts(
    left: DataFrame, right: DataFrame, key: str, salt_counts: DataFrame | None
) -> DataFrame:
    """Left join on `key`, salting the keys listed in `salt_counts`.

    `salt_counts` comes from `compute_lookup_salt_counts` or `compute_pair_salt_counts`.

    Adaptive execution cannot split the right side of a left join or a join to an aggregate.
    Instead, a skewed key's rows are spread over salt buckets, and every left bucket is joined to
    every right bucket.
    """
    right = right.filter(f"{key} IS NOT NULL")
    right_columns = [column for column in right.columns if column != key]
    if salt_counts is None:
        return left.join(right, key, "left").select(*left.columns, *right_columns)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # The partition id separates exact duplicates and, unlike a random salt, is stable on retry.
        row_hash = (
            f"xxhash64({', '.join(_get_hashable_columns(df))}, spark_partition_id())"
        )
        other_side_salts = (
            f"explode(sequence(0, greatest(_{other_side}_shares, 1) - 1))"
        )
        return (
            df.join(salt_counts, F.expr(f"{key} <=> _split_key"), "left")
            .selectExpr(
                "*", f"pmod({row_hash}, greatest(_{side}_shares, 1)) AS _{side}_share"
            )
            .selectExpr("*", f"{other_side_salts} AS _{other_side}_share")
        )

    join_keys = [key, "_left_share", "_right_share"]
    salted_right = add_salt(right, "right", "left").selectExpr(
        *join_keys, *right_columns, "true AS _matched"
    )
    return (
        add_salt(left, "left", "right")
        # Stop adaptive execution from coalescing partitions with small input but large output.
        .repartition(get_task_count(left.sparkSession), *join_keys)
        .join(salted_right, join_keys, "left")
        # A key salted on the right always has matches, so drop unmatched rows from empty buckets.
        .filter("_matched OR coalesce(_right_shares, 0) <= 1")
        .select(*left.columns, *right_columns)
    )


def _get_hashable_columns(df: DataFrame) -> list[str]:
    return [column for column, dtype in df.dtypes if "map<" not in dtype]
