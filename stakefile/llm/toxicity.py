"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.convnet import ConvNet, TrainingConfig, train
from stakefile.llm.frames import join_settings
from stakefile.operators.joins import bloom_filter_rows
from stakefile.runtime import checkpoint_to_storage

DEFAULT_THRESHOLD = 0.3
# Thresholds are whole percentages. This is the penalty, in errors, per point from the default.
_THRESHOLD_PENALTY = 0.1


@dataclass(frozen=True)
class SampleLimits:
    """Per-class size limits for the training sample. Texts are never truncated."""

    texts: int = 4_000
    text_bytes: int = 12 << 20


@dataclass(frozen=True)
class ToxicityFilter:
    """A text-only classifier and its decision `thresholds`, keyed by `language`."""

    network: ConvNet
    thresholds: DataFrame

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score` (0 to 1), language `threshold` and `rejected` flag.

        Texts are never truncated, and a null text is scored as an empty string. A null language is
        treated as its own language; languages without labels use the default threshold. A score
        equal to the threshold is rejected. Duplicate rows are preserved, extra columns are ignored,
        and empty input returns no rows.
        """
        classified = self._judged(docs.select("doc_id", "text", "lang"))
        return classified.select("row.doc_id", "score", "threshold", "rejected")

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `judge` does not reject, with all their columns."""
        return self._judged(docs).filter("NOT rejected").select("row.*")

    def _judged(self, docs: DataFrame) -> DataFrame:
        scored = docs.select(
            *to_aliased_columns(row="struct(*)", language="struct(lang)"),
            _score_column(self.network),
        )
        return (
            join_settings(scored, self.thresholds, "language")
            .fillna(DEFAULT_THRESHOLD, "threshold")
            .selectExpr("*", "score >= threshold AS rejected")
        )


def fit_toxicity_filter(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    how: TrainingConfig = TrainingConfig(),
) -> ToxicityFilter:
    """Train the network on a bounded sample and calibrate thresholds on all labelled texts.

    `labels` has `doc_id` and `toxic`. Rows with a null in either are ignored, and a document with
    several labels is toxic if any of them is. With no toxic examples, nothing is rejected.
    """
    labels = checkpoint_to_storage(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(*to_aliased_columns(toxic="max(int(toxic != 0))"))
    )
    candidates = bloom_filter_rows(
        docs.select("doc_id", "text", "lang"), labels, "bigint(doc_id)"
    )
    labelled = checkpoint_to_storage(candidates.join(labels, "doc_id"))
    network = _fit_network(labelled, limits, how)
    scored = labelled.select(
        "toxic", *to_aliased_columns(language="struct(lang)"), _score_column(network)
    )
    return ToxicityFilter(network, checkpoint_to_storage(calibrate_thresholds(scored)))


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the `threshold` on `score` that minimizes errors against `toxic` per `language`.

    Distance from the default is penalized, so languages with few labels stay close to it.
    """
    distance = f"abs(cut - {round(100 * DEFAULT_THRESHOLD)})"
    return (
        scored.groupBy(
            "language", "toxic", *to_aliased_columns(percent="floor(100 * score)")
        )
        .count()
        .selectExpr("*", "explode(sequence(1, 99)) AS cut")
        .groupBy("language", "cut")
        .agg(
            *to_aliased_columns(errors="sum(IF(int(percent >= cut) = toxic, 0, count))")
        )
        .selectExpr("*", f"errors + {_THRESHOLD_PENALTY} * {distance} AS cost")
        .groupBy("language")
        .agg(*to_aliased_columns(threshold="min(struct(cost, cut)).cut / 100"))
    )


def _fit_network(
    labelled: DataFrame, limits: SampleLimits, how: TrainingConfig
) -> ConvNet:
    """Train on distinct texts sampled per class in hash order, so duplicates cannot dominate."""
    examples = labelled.fillna("", "text").selectExpr(
        "xxhash64(text) AS ticket", "text", "toxic"
    )
    deduplicated = checkpoint_to_storage(
        examples.groupBy("ticket").agg(
            *to_aliased_columns(
                toxic="max(toxic)", text_bytes="max(octet_length(text))"
            )
        )
    )
    label_by_hash: dict[int, int] = {}
    for label in (0, 1):
        eligible = deduplicated.filter(
            f"toxic = {label} AND text_bytes <= {limits.text_bytes}"
        )
        rows = eligible.orderBy("ticket").take(limits.texts)
        cumulative_bytes = accumulate(row.text_bytes for row in rows)
        label_by_hash |= {
            row.ticket: label
            for row, n in zip(rows, cumulative_bytes)
            if n <= limits.text_bytes
        }

    hash_literals = ", ".join(f"{text_hash}L" for text_hash in label_by_hash) or "NULL"
    sample = examples.drop("toxic").filter(f"ticket IN ({hash_literals})").distinct()
    texts = sample.toArrow().sort_by("ticket")["text"].combine_chunks()
    targets = np.array([label for _, label in sorted(label_by_hash.items())], int)
    network = train(texts, targets, how)

    # Apply a prior correction: the minority class is overrepresented in the sample.
    class_counts = dict(deduplicated.groupBy("toxic").count().collect())
    sampling_rates = [
        ((targets == label).sum() + 1) / (class_counts.get(label, 0) + 1)
        for label in (0, 1)
    ]
    network.output_bias += (
        math.log(sampling_rates[0] / sampling_rates[1]) if targets.any() else -math.inf
    )
    return network


def _score_column(network: ConvNet) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts))

    # Mark the UDF nondeterministic so that a filter on the score does not run inference twice.
    return score.asNondeterministic()("text").alias("score")
