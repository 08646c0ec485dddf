"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict
from hashlib import sha256

import pytest

from stakefile.llm.exact_dedup import (
    NUM_SUMMARIES,
    drop_exact_duplicates,
    aggregate_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
)
from tests.support.tables import assert_same_rows

# A third of the rows share one text, and every other text appears twice.
SKEWED_ROWS = [
    (100 + n, "Hot" if n % 3 == 0 else f"text {n // 3}") for n in range(3_000)
]


def compute_expected(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("counters", [2, 190])
def test_duplicate_groups_are_exact_for_any_counter_limit(spark, counters):
    rows = make_edge_case_rows() + SKEWED_ROWS
    marked_df = mark_exact_duplicates(make_documents_df(spark, rows), counters)
    assert_same_rows(marked_df.collect(), compute_expected(rows))
    assert_no_python_udfs(marked_df)


@pytest.mark.parametrize("counters", [2, 190])
def test_keeps_one_full_row_per_text(spark, counters):
    rows = make_edge_case_rows() + SKEWED_ROWS + SKEWED_ROWS[-3:]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df, counters)
    keep_id_by_digest = {
        digest: keep_id for _, keep_id, _, _, digest in compute_expected(rows)
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [(doc_id,) for doc_id in keep_id_by_digest.values()],
    )


def test_heavy_hitters_are_detected_and_counted_exactly(spark):
    digest_sql = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 ELSE id DIV 3 END"
    )
    digests_df = spark.range(300_000).selectExpr(
        "id AS doc_id", f"{digest_sql} AS digest"
    )
    heavy_hitters = aggregate_heavy_hitters(digests_df, counters=20).collect()
    assert {(-1, 299_997, 100_000), (-2, 299_971, 10_000)} <= set(heavy_hitters)
    assert len(heavy_hitters) <= NUM_SUMMARIES * 20


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        mark_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
