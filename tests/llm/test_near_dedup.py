"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stakefile.llm.collisions import Block, BlockMember
from stakefile.llm.minhash import MinHashConfig
from stakefile.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from stakefile.llm.queries import near_copies
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support.parallel import in_parallel
from tests.support.tables import assert_same_rows, read_rows

TRIGRAM_SIMILARITY = MinHashConfig(shingle_words=3, min_percent=85)


def extract_shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    } - {()}


def compute_expected(rows, likeness):
    shingle_sets = [
        (doc_id, extract_shingles(text, likeness.shingle_words))
        for doc_id, text, *_ in rows
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    for (left_id, left), (right_id, right) in combinations(candidates, 2):
        overlap = len(left & right)
        if 100 * overlap >= likeness.min_percent * (len(left) + len(right) - overlap):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles), min(clusters[n]), n == min(clusters[n]))
        for n, shingles in shingle_sets
    ]


def mutate_words(words, rng, num_changes):
    words = list(words)
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = rng.choice(["alt", "neu"])
    return words


def make_near_duplicate_cluster():
    """Return variants of one text above and below the threshold, some linked only transitively."""
    rng = random.Random(1)
    base = generate_words("crowd", 120)
    texts = [mutate_words(base, rng, rng.randrange(7)) for _ in range(150)]
    texts += [mutate_words(text, rng, 1) for text in texts[:60]]
    return [(1_000 + n, " ".join(text)) for n, text in enumerate(texts)]


def make_near_duplicate_chain():
    """Return a chain of near-duplicate texts in which the first and last do not overlap."""
    words = generate_words("chain", 400)
    ids = random.Random(2).sample(range(2_000, 2_040), 40)
    return [
        (doc_id, " ".join(words[6 * n : 6 * n + 100])) for n, doc_id in enumerate(ids)
    ]


def make_shared_passage_rows():
    passage = generate_words("passage", 80)
    return [
        (3_000 + n, " ".join(passage + generate_words(n, 12 + n))) for n in range(40)
    ]


@pytest.mark.parametrize(
    ("likeness", "block_docs"),
    [(TRIGRAM_SIMILARITY, 500), (TRIGRAM_SIMILARITY, 7), (MinHashConfig(), 20)],
)
@in_parallel
def test_clusters_match_brute_force_at_any_block_size(spark, likeness, block_docs):
    rows = (
        make_edge_case_rows()
        + make_near_duplicate_cluster()
        + make_near_duplicate_chain()
        + make_shared_passage_rows()
    )
    rows.append((10, make_edge_case_rows()[5][1] + " and a little more"))
    marked_df = mark_near_duplicates(
        make_documents_df(spark, rows), likeness, block_docs
    )
    assert_same_rows(marked_df.collect(), compute_expected(rows, likeness))


@pytest.mark.usefixtures("tiny_groups")
def test_deduplicates_pair_at_threshold_and_preserves_schema(spark):
    words = generate_words("limit", 102)
    other_words = generate_words("below", 102)
    texts = [words, words[:87], other_words, other_words[:86], *[words] * 8]
    docs_df = make_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)] + [(None, None)]
    )
    deduped_df = drop_near_duplicates(docs_df, TRIGRAM_SIMILARITY)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(deduped_df.select("doc_id").collect(), [(0,), (2,), (3,), (None,)])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(
        near_copies(spark, sample_dir).collect(),
        compute_expected(rows, TRIGRAM_SIMILARITY),
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("length", [100, 5_000])
def test_signature_collision_rate_matches_jaccard_similarity(length):
    config = MinHashConfig(shingle_words=1)
    collisions = []
    for seed in range(60):
        words = [f"{seed}-{n}" for n in range(length)]
        texts = pa.array([" ".join(words), " ".join(words[: length * 8 // 10])])
        left, right = map(config.signature, config.shingle_sets(texts))
        collisions.append((left == right).sum())
    assert np.mean(collisions) == pytest.approx(0.8 * config.coordinates, abs=2)
    assert np.std(collisions) == pytest.approx(
        (0.16 * config.coordinates) ** 0.5, rel=0.3
    )
    assert min(collisions) > config.min_collisions


def test_near_duplicate_block_compares_each_set_once(monkeypatch):
    rng = random.Random(3)
    base = generate_words("block", 300)
    texts = pa.array([" ".join(mutate_words(base, rng, 1)) for _ in range(200)])
    shingle_sets = TRIGRAM_SIMILARITY.shingle_sets(texts)
    block = Block(
        [
            BlockMember(0, 0, False, n, n, [1], shingles)
            for n, shingles in enumerate(shingle_sets)
        ],
        TRIGRAM_SIMILARITY,
    )
    compared = []
    original_confirmed = block._confirmed
    monkeypatch.setattr(
        block,
        "_confirmed",
        lambda probe, candidates: compared.extend(candidates)
        or original_confirmed(probe, candidates),
    )
    block.connect()
    assert set(block.roots) == {0} and len(compared) == 199
