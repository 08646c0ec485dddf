"""Exact deduplication by digest, with heavy hitters resolved before the shuffle to avoid skew.

Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. In
each group the row with the largest `doc_id` is kept, and null ids sort lowest. Texts are compared
in full regardless of length, other columns are not compared, and empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.text import lower_ascii, null_to_empty
from stakefile.operators.joins import lookup_join
from stakefile.runtime import checkpoint_to_storage

# Digests are hash-partitioned across this many summaries, so no single task merges all of them.
NUM_SUMMARIES = 16
NUM_COUNTERS = 190
_GROUP_AGGREGATES = {"keep_id": "max(doc_id)", "group_size": "count(*)"}


def mark_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the compared `text_sha256` per row.

    Repeated rows each count towards `group_size`, and every row whose id equals the group's
    `keep_id` is marked `kept`.
    """
    digests = _compute_digests(docs)
    heavy_hitters = F.broadcast(aggregate_heavy_hitters(digests, counters))
    long_tail = digests.join(heavy_hitters, "digest", "left_anti")
    duplicate_groups = checkpoint_to_storage(
        long_tail.groupBy("digest")
        .agg(*to_aliased_columns(**_GROUP_AGGREGATES))
        .filter("group_size > 1")
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(
            lookup_join(long_tail, duplicate_groups, "digest", row_cnt="group_size")
        )
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "doc_id <=> coalesce(keep_id, doc_id) AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return exactly one row per distinct text, with all columns, even if whole rows repeat."""
    heavy_hitters = aggregate_heavy_hitters(
        _compute_digests(docs), counters
    ).withColumnRenamed("digest", "heavy_digest")
    is_heavy_duplicate = F.expr("digest = heavy_digest AND NOT row.doc_id <=> keep_id")
    row_number_expr = "row_number() OVER (PARTITION BY digest ORDER BY row.doc_id DESC)"
    return (
        docs.select(*to_aliased_columns(row="struct(*)"), _text_digest())
        .join(F.broadcast(heavy_hitters), is_heavy_duplicate, "left_anti")
        .selectExpr("row", f"{row_number_expr} AS place")
        .filter("place = 1")
        .select("row.*")
    )


def aggregate_heavy_hitters(
    digests: DataFrame, counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return `digest`, `keep_id` and `group_size` for up to `NUM_SUMMARIES * counters` top digests.

    `approx_top_k` is Spark's Misra-Gries summary, in the mergeable form of Anderson et al. (IMC
    2017): each task keeps a fixed number of counters and decrements them all when none is free. It
    finds every digest that exceeds about 5 / (NUM_SUMMARIES * counters) of the rows but
    undercounts, so the candidates are then counted exactly, with map-side partial aggregation.
    """
    hash_expr = "xxhash64(digest)"
    candidates = (
        digests.groupBy(
            *to_aliased_columns(summary=f"pmod({hash_expr}, {NUM_SUMMARIES})")
        )
        .agg(
            *to_aliased_columns(
                frequent=f"approx_top_k({hash_expr}, {counters}, {counters})"
            )
        )
        .selectExpr("explode(frequent.item) AS candidate")
    )
    candidate_rows = digests.join(
        F.broadcast(candidates), F.expr(f"{hash_expr} = candidate"), "left_semi"
    )
    return checkpoint_to_storage(
        candidate_rows.groupBy("digest")
        .agg(*to_aliased_columns(**_GROUP_AGGREGATES))
        .filter("group_size > 1")
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return checkpoint_to_storage(docs.select("doc_id", _text_digest()))


def _text_digest() -> Column:
    return F.unhex(F.sha2(lower_ascii(null_to_empty("text")), 256)).alias("digest")
