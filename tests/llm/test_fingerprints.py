"""Test fingerprint collision rates against the generalised Jaccard similarity."""

from collections import Counter
from statistics import mean

import pytest

from stakefile.llm.fingerprints import fingerprint_texts, likeness
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support.tables import assert_same_rows, create_df

# Term frequencies for pairs of texts over the same small set of terms.
WEIGHTS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1], [7]),
    ([2, 3], [3, 2]),
    ([40, 1, 1], [1, 1, 40]),
    ([100, 10, 1], [90, 20, 0]),
]


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    rows = [
        (
            case,
            trial,
            side,
            " ".join(f"t{trial}x{n} " * count for n, count in enumerate(counts)),
        )
        for case, pair in enumerate(WEIGHTS)
        for trial in range(250)
        for side, counts in enumerate(pair)
    ]
    texts_df = create_df(spark, "pair int, trial int, side int, text string", rows)
    fingerprints_df = fingerprint_texts(texts_df, ["pair", "trial", "side"])
    assert_no_python_udfs(fingerprints_df)
    pairs_df = (
        fingerprints_df.groupBy("pair", "trial")
        .pivot("side", [0, 1])
        .agg({"fingerprint": "max"})
    )
    actual = pairs_df.select("pair", likeness("0", "1")).collect()
    for case, (left, right) in enumerate(WEIGHTS):
        jaccard = sum(map(min, left, right)) / sum(map(max, left, right))
        assert mean(
            similarity for n, similarity in actual if n == case
        ) == pytest.approx(jaccard, abs=0.02)


@pytest.mark.parametrize("samples", [4, 128])
def test_edge_case_rows_are_fingerprinted_by_their_terms(spark, samples):
    rows = make_edge_case_rows() + [(10, "WORDS, two!")]
    actual = fingerprint_texts(
        make_documents_df(spark, rows), ["doc_id", "term"], samples
    ).collect()
    assert_same_rows([row[:2] for row in actual], [(row[0], "extra") for row in rows])
    assert {len(row.fingerprint) for row in actual} == {8 * samples}
    fingerprint_counts = Counter(row.fingerprint for row in actual)
    # Four rows without terms, three duplicates, and two pairs that differ only in case or word order.
    assert [count for count in sorted(fingerprint_counts.values()) if count > 1] == [
        2,
        2,
        3,
        4,
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_texts(make_documents_df(spark, [])).isEmpty()
