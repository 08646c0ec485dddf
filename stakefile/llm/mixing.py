"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each source is repeated for as many full epochs as its target allows. The remainder is sampled from
its documents with the lowest hash (the `ticket` column). The sampling threshold comes from a
histogram of word counts by hash bucket, and only the bucket containing the target is refined.
All budgets use the same hashes, so the mix for a smaller budget is a subset of any larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.frames import join_settings
from stakefile.llm.text import null_to_empty, word_count
from stakefile.operators.joins import bloom_filter_rows
from stakefile.operators.running import with_global_row_number
from stakefile.runtime import checkpoint_to_storage

# Hash bits resolved by each histogram level. Only the first, coarse level scans all documents.
_LEVEL_BITS = (10, 15, 15)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: document `sizes`, plus full `epochs` and the hash `threshold` in `cuts`."""

    sizes: DataFrame
    cuts: DataFrame
    budgets: Sequence[float]
    seed: int

    def report(self, budget: float = 1.0) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns: `doc_id`, `size`, `source_size`, `target`, `taken` (in words), `copies`, `source`.
        """
        return self._with_copies(self.sizes, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "origin.source",
        )

    def apply(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Sample the rows the mix was planned for, emitting each once per planned copy."""
        keyed_df = docs.select(
            *to_aliased_columns(row="struct(*)"), *_source_and_sampling_keys(self.seed)
        )
        return (
            self._with_copies(keyed_df, budget)
            .selectExpr("row", "explode(array_repeat(true, int(copies)))")
            .select("row.*")
        )

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        thresholds = self.cuts.filter(f"budget_no = {self.budgets.index(budget)}")
        return join_settings(df, thresholds, "origin").selectExpr(
            "*", "epochs + int(ticket < threshold) AS copies"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget, a multiple of the corpus word count, across sources by `weight`.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed to the
    other sources. Documents are never split, so a source misses its target by at most half a
    document. Duplicate rows share a hash and count as one document for this bound.

    Null text has zero words, and a null source is treated like any other. Sources without a
    positive weight are excluded, and multiple rows for a source in `weights` are summed. On a tie
    between overshooting and undershooting the target, the document is included. Other columns are
    ignored, and empty input produces an empty mix.
    """
    sizes = checkpoint_to_storage(
        docs.select(
            "doc_id",
            word_count(null_to_empty("text")).alias("size"),
            *_source_and_sampling_keys(seed),
        )
    )
    source_weights = weights.groupBy(*to_aliased_columns(origin="struct(source)")).agg(
        *to_aliased_columns(weight="sum(weight)")
    )
    sources = checkpoint_to_storage(
        sizes.groupBy("origin")
        .agg(
            *to_aliased_columns(
                source_size="sum(size)", most=f"{max_epochs} * sum(size)"
            )
        )
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    )
    rates = [_compute_words_per_weight(sources, budget) for budget in budgets]
    targets = (
        sources.select("*", F.posexplode(F.lit(rates)).alias("budget_no", "rate"))
        .selectExpr(
            "origin", "budget_no", "source_size", "least(rate * weight, most) AS target"
        )
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
        )
    )
    return MixPlan(
        sizes, _with_sampling_thresholds(targets, sizes), tuple(budgets), seed
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin, in code point order with nulls last."""
    sources = (
        docs.select("source").distinct().selectExpr("*", "isnull(source) AS is_null")
    )
    weight_index = F.expr(f"int((place - 1) % {len(weight_cycle)})")
    return with_global_row_number(sources, ["is_null", "source"], "place").select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), weight_index).alias(
            "weight"
        ),
    )


def _source_and_sampling_keys(seed: int) -> list[Column]:
    """Return the source join key, wrapped in a struct to be null-safe, and the sampling hash."""
    hash_expr = (
        f"shiftrightunsigned(xxhash64({seed}, doc_id, text), {64 - sum(_LEVEL_BITS)})"
    )
    return to_aliased_columns(origin="struct(source)", ticket=hash_expr)


def _compute_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit weight, redistributing excess until no more sources hit their cap."""
    rate = 0.0
    while True:
        is_capped = f"most < {rate!r}D * weight"
        remaining_words = (
            f"{float(budget)!r}D * sum(source_size) - sum(IF({is_capped}, most, 0))"
        )
        (next_rate,) = sources.selectExpr(
            f"try_divide({remaining_words}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _with_sampling_thresholds(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add a `threshold` per target by refining the hash `bucket` that covers its `missing` words."""
    thresholds = targets.selectExpr(
        "*", "target - epochs * source_size AS missing", "0L AS bucket"
    )
    candidates = sizes.select("origin", "ticket", "size")
    running_total = "sum(words) OVER (PARTITION BY of_origin, parent ORDER BY child)"
    join_condition = "origin = of_origin AND bucket = parent AND before < missing AND missing <= after"
    for level, bits in enumerate(_LEVEL_BITS, start=1):
        remaining_bits = sum(_LEVEL_BITS[level:])
        child_bucket = f"shiftright(ticket, {remaining_bits})"
        histogram = (
            candidates.groupBy(
                *to_aliased_columns(of_origin="origin", child=child_bucket)
            )
            .agg(*to_aliased_columns(words="sum(size)"))
            .selectExpr("*", f"shiftright(child, {bits}) AS parent")
            .selectExpr(
                "*", f"{running_total} AS after", f"{running_total} - words AS before"
            )
        )
        # A target met exactly by full epochs has no remainder, matches no bucket and gets threshold 0.
        thresholds = checkpoint_to_storage(
            thresholds.join(histogram, F.expr(join_condition), "left").selectExpr(
                *targets.columns,
                "missing - before AS missing",
                "child AS bucket",
                "coalesce(child + int(2 * missing >= before + after), 0) AS threshold",
            )
        )
        if remaining_bits:
            bucketed = candidates.withColumn("bucket", F.expr(child_bucket))
            candidates = checkpoint_to_storage(
                bloom_filter_rows(bucketed, thresholds, "origin", "bucket")
            )
    return thresholds.drop("missing", "bucket")
