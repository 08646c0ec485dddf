"""Detect PII spans using weak supervision, with labeler reliability learned from the corpus.

High-recall patterns generate candidates, and regex, gazetteer and context labelers vote on each.
Expectation-maximisation estimates each labeler's reliability per PII type from vote agreement
across the corpus. The resulting soft labels train the classifier that makes the final prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.label_model import (
    estimate_reliabilities,
    fit_classifier,
    compute_soft_labels,
)
from stakefile.llm.pii_labelers import (
    FEATURES,
    PII_TYPES,
    LABELERS,
    PiiType,
    case_by_pii_type,
)
from stakefile.runtime import checkpoint_to_storage

_CONTEXT_CHARS = 40
_MODEL_INPUTS = (*LABELERS, *FEATURES)


class PiiTypeModel(NamedTuple):
    """Labeler reliabilities and final classifier parameters for one PII type."""

    reliabilities: dict[str, float]
    bias: float
    weights: dict[str, float]

    def probability(self) -> str:
        terms = " + ".join(
            f"{weight!r}D * {name}" for name, weight in self.weights.items()
        )
        return f"1 / (1 + exp(-({self.bias!r}D + {terms})))"


@dataclass(frozen=True)
class PiiScanResult:
    """PII `candidates` with their labeler votes, and the `models` fitted to them per PII type."""

    candidates: DataFrame
    models: dict[str, PiiTypeModel]

    def spans(self, min_probability: float = 0.7) -> DataFrame:
        """Return `doc_id` and `spans` per input row, sorted by start and then `PII_TYPES` order.

        Each span has `kind`, `start` and `end` (in code points, end exclusive), the classifier's
        `probability`, and a `certain` flag. Flagged spans are kept regardless of probability. Spans
        of the same type never overlap, but spans of different types may.
        """
        probability_exprs = {
            name: model.probability() for name, model in self.models.items()
        }
        certain_expr = case_by_pii_type(
            lambda pii_type: "regex_check = 1" if pii_type.certain else "false"
        )
        type_names = ", ".join(f"'{pii_type.name}'" for pii_type in PII_TYPES)
        accepted_span = f"IF(certain OR probability >= {min_probability}, span, NULL)"
        span_struct = f"""named_struct('kind', array({type_names})[span.kind], 'start', span.start,
            'end', span.end, 'probability', span.probability, 'certain', span.certain)"""
        return (
            self.candidates.select(
                "row_id",
                "doc_id",
                "kind",
                "chars",
                *to_aliased_columns(
                    end="sum(gap + chars) OVER (PARTITION BY row_id, kind ORDER BY place)",
                    probability=f"double({case_by_pii_type(lambda pii_type: probability_exprs.get(pii_type.name))})",
                    certain=certain_expr,
                ),
            )
            .select(
                "*",
                *to_aliased_columns(
                    span="struct(end - chars start, kind, end, probability, certain)"
                ),
            )
            .groupBy("row_id", "doc_id")
            .agg(
                *to_aliased_columns(
                    spans=f"transform(sort_array(collect_list({accepted_span})), span -> {span_struct})"
                )
            )
            .drop("row_id")
        )


def detect_pii(docs: DataFrame) -> PiiScanResult:
    """Scan the full text of each document once and fit per-type models on all candidates.

    Null or empty text has no spans. Ids may be null, and duplicate rows each get their own spans.
    Other columns are ignored, and empty input returns no rows.
    """
    match_exprs = ", ".join(
        _find_matches_expr(type_index, pii_type)
        for type_index, pii_type in enumerate(PII_TYPES)
    )
    candidates = checkpoint_to_storage(
        docs.selectExpr("monotonically_increasing_id() AS row_id", "doc_id", "text")
        .selectExpr(
            "row_id",
            "doc_id",
            f"posexplode_outer(concat({match_exprs})) AS (place, found)",
        )
        .selectExpr("row_id", "doc_id", "place", "found.*")
        .selectExpr(
            "*",
            "regexp_replace(value, '[^0-9]', '') AS digits",
            "length(value) AS chars",
        )
        .select(
            "row_id",
            "doc_id",
            "place",
            "kind",
            "gap",
            "chars",
            *to_aliased_columns(**LABELERS, **FEATURES),
        )
    )
    # Safe to collect: at most 3 * 2^8 input combinations per PII type, regardless of corpus size.
    input_counts = (
        candidates.dropna(subset="kind")
        .groupBy("kind", *_MODEL_INPUTS)
        .count()
        .collect()
    )
    counts_by_type = groupby(sorted(input_counts), key=lambda row: row.kind)
    models = {
        PII_TYPES[type_index].name: _fit_type_model(np.array(list(rows)))
        for type_index, rows in counts_by_type
    }
    return PiiScanResult(candidates, models)


def _find_matches_expr(type_index: int, pii_type: PiiType) -> str:
    """Build SQL for a PII type's leftmost matches, each with its `gap` and `before` context."""
    pattern = f"r'{pii_type.pattern}'"
    match_struct = f"""named_struct('kind', {type_index}, 'value', value, 'gap', length(gap),
        'before', right(gap, {_CONTEXT_CHARS}))"""
    matches_with_gaps = f"""zip_with(regexp_extract_all(text, {pattern}, 0), split(text, {pattern}),
        (value, gap) -> IF(value IS NULL, NULL, {match_struct}))"""
    return f"IF(text RLIKE {pattern}, array_compact({matches_with_gaps}), array())"


def _fit_type_model(input_counts: np.ndarray) -> PiiTypeModel:
    """Fit one PII type's model from rows of (type index, model inputs..., count)."""
    inputs = input_counts[:, 1:-1]
    counts = input_counts[:, -1]
    votes = inputs[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    design_matrix = np.c_[np.ones(len(inputs)), inputs]
    bias, *weights = fit_classifier(
        design_matrix, compute_soft_labels(votes, reliabilities), counts
    ).tolist()
    return PiiTypeModel(
        dict(zip(LABELERS, reliabilities.tolist())),
        bias,
        dict(zip(_MODEL_INPUTS, weights)),
    )
