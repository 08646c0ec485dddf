"""Licence detection using the Dice coefficient between word bigrams of passages and templates.

Sets of sizes a and b can reach a coefficient of t only if b * t / (2 - t) <= a <= b * (2 - t) / t,
so a size filter prunes most templates for each passage. The scan needs no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakefile.llm.licence_templates import TEMPLATES
from stakefile.llm.text import null_to_empty, extract_terms

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
# Patterns that split a text into paragraphs, lines and sentences.
_PASSAGE_DELIMITERS = (_PARAGRAPH_BREAK, r"\n", r"[.!?]\s|\n")
_CATALOGUE_SCHEMA = """array<struct<
    licence: string, bigrams: array<string>, fewest: int, most: int, paragraphs: int>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best `licence` with its `dice` and `passage`, and all `licences`.

    The full text and each of its paragraphs, lines and sentences are compared with `templates`, a
    sequence of (licence, text) pairs, ignoring case and punctuation. A template of n paragraphs is
    also compared with every window of up to n consecutive paragraphs. Each passage is assigned its
    best-matching template if the score reaches `min_dice`. Ties are broken by licence name, then by
    passage text. Some licences, such as the BSD variants, share most of their wording, so a licence
    is dropped if its best passage is contained in, or mostly consists of, a higher-scoring one.

    Documents without a notice, including null and empty ones, get nulls and an empty list. Ids may
    be null, and duplicate rows are each scanned. Other columns are ignored, and empty input returns
    no rows.
    """
    entries = [
        _build_catalogue_entry(licence, text, Fraction(str(min_dice)))
        for licence, text in templates
    ]
    catalogue = F.from_json(F.lit(json.dumps(entries)), _CATALOGUE_SCHEMA)
    prefilter_bigrams = F.from_json(
        F.lit(json.dumps(_select_prefilter_bigrams(entries))), "array<string>"
    )

    text = null_to_empty("text")

    def find_notices(bigrams: Column) -> Column:
        passages = F.transform(
            _extract_passages(text, _max_template_paragraphs(bigrams, catalogue)),
            lambda passage: passage.withField(
                "bigrams", F.array_distinct(_extract_bigrams(passage.text))
            ),
        )
        best_matches = F.transform(
            passages, lambda passage: _find_best_match(passage, catalogue)
        )
        matches = F.sort_array(
            F.filter(best_matches, lambda match: -match.minus_dice >= min_dice)
        )
        notices = _evaluate_once(
            _evaluate_once(matches, _best_match_per_licence), _drop_overlapping_matches
        )
        return F.when(F.arrays_overlap(bigrams, prefilter_bigrams), notices)

    return docs.select(
        "doc_id", _evaluate_once(_extract_bigrams(text), find_notices).alias("notices")
    ).selectExpr(
        "doc_id",
        "get(notices, 0).licence AS licence",
        "-get(notices, 0).minus_dice AS dice",
        "get(notices, 0).passage AS passage",
        "coalesce(sort_array(notices.licence), array()) AS licences",
    )


def _build_catalogue_entry(licence: str, text: str, min_dice: Fraction) -> dict:
    """Build an entry with a template's bigrams, longest first, and the size bounds for a match."""
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    bigrams = sorted(
        {" ".join(pair) for pair in pairwise(words)}, key=lambda b: (-len(b), b)
    )
    if not bigrams:
        raise ValueError(f"a template for {licence} has fewer than two words")
    ratio = min_dice / (2 - min_dice)
    return {
        "licence": licence,
        "bigrams": bigrams,
        "fewest": math.ceil(len(bigrams) * ratio),
        "most": math.floor(len(bigrams) / ratio),
        "paragraphs": len(re.split(r"\n\s*\n", text.strip())),
    }


def _select_prefilter_bigrams(entries: Sequence[dict]) -> list[str]:
    """Return the bigrams for prefix filtering.

    A match shares at least `fewest` bigrams with its template, so it must contain one of these.
    """
    prefixes = [
        entry["bigrams"][: len(entry["bigrams"]) - entry["fewest"] + 1]
        for entry in entries
    ]
    return sorted({bigram for bigrams in prefixes for bigram in bigrams})


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than at every reference."""
    return F.transform(F.array(value), func)[0]


def _max_template_paragraphs(bigrams: Column, catalogue: Column) -> Column:
    """Return the largest paragraph count among templates that share enough of these bigrams."""

    def count_paragraphs(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template.bigrams))
        is_candidate = (template.paragraphs > 1) & (overlap >= template.fewest)
        return F.when(is_candidate, template.paragraphs).otherwise(1)

    return F.array_max(F.transform(catalogue, count_paragraphs))


def _extract_passages(text: Column, max_paragraphs: Column) -> Column:
    """Return the full text, its windows of up to `max_paragraphs` paragraphs, lines and sentences.

    Each passage is a struct of its `text` and the minimum number of `paragraphs` that a template
    must have to be compared with it.
    """

    def build_passage(parts: Column) -> Column:
        joined = F.array_join(parts, "\n\n")
        return F.struct(joined.alias("text"), F.size(parts).alias("paragraphs"))

    def build_windows(paragraphs: Column) -> Column:
        def windows_of_length(length: Column) -> Column:
            return F.transform(
                paragraphs,
                lambda _, i: build_passage(F.slice(paragraphs, i + 1, length)),
            )

        lengths = F.array_remove(F.sequence(F.lit(1), max_paragraphs), 1)
        return F.flatten(F.transform(lengths, windows_of_length))

    nonblank_paragraphs = F.filter(
        F.split(text, _PARAGRAPH_BREAK), lambda part: part.rlike(r"[\p{L}\p{N}]")
    )
    segments = F.array_distinct(
        F.concat(F.array(text), *(F.split(text, sep) for sep in _PASSAGE_DELIMITERS))
    )
    return F.concat(
        F.transform(segments, lambda segment: build_passage(F.array(segment))),
        _evaluate_once(nonblank_paragraphs, build_windows),
    )


def _extract_bigrams(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, i: F.concat(F.get(words, i), F.lit(" "), word)
        )

    return _evaluate_once(
        extract_terms(F.regexp_replace(text, "(?i)licence", "license")), to_bigrams
    )


def _find_best_match(passage: Column, catalogue: Column) -> Column:
    """Return the best match among size-compatible templates, as a struct that sorts best first."""
    size = F.size(passage.bigrams)

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(passage.bigrams, template.bigrams))
        return F.struct(
            (-2 * overlap / (size + F.size(template.bigrams))).alias("minus_dice"),
            template.licence.alias("licence"),
            passage.text.alias("passage"),
        )

    def is_candidate(template: Column) -> Column:
        has_enough_paragraphs = passage.paragraphs <= template.paragraphs
        return size.between(template.fewest, template.most) & has_enough_paragraphs

    return F.array_min(F.transform(F.filter(catalogue, is_candidate), score_template))


def _best_match_per_licence(fits: Column) -> Column:
    """Return the first match for each licence from an array sorted best first."""
    return F.transform(
        F.array_distinct(fits.licence),
        lambda licence: F.element_at(
            fits, F.array_position(fits.licence, licence).cast("int")
        ),
    )


def _drop_overlapping_matches(fits: Column) -> Column:
    """Drop matches whose passage is contained in, or mostly consists of, a better match's."""

    def is_superseded_by(match: Column, other: Column) -> Column:
        covers_majority = 2 * F.length(other.passage) > F.length(match.passage)
        is_nested = (
            other.passage.contains(match.passage)
            | match.passage.contains(other.passage) & covers_majority
        )
        return (other.minus_dice < match.minus_dice) & is_nested

    return F.filter(
        fits,
        lambda match: ~F.exists(fits, lambda other: is_superseded_by(match, other)),
    )
