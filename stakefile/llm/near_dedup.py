"""Near-duplicate detection using an inverted index over MinHash signatures.

1. Documents with identical shingle sets are deduplicated, with the smallest id as representative.
2. Each representative is indexed by its tokens, one per signature position and value. Near
   duplicates share at least `min_collisions` tokens, so at least one lies outside either document's
   `min_collisions - 1` most frequent. Joining only on that prefix (prefix filtering) skips the
   posting lists of common passages.
3. The most central document in a posting list is its leader, and lists with the same leader form a
   neighbourhood. Each neighbourhood is split into blocks of bounded size, where collisions are
   counted and edges are verified against the full shingle sets. A block returns one row per
   document, never all pairs.
4. Members not connected to the leader within their own block are replicated to the other blocks
   (`is_guest`), so blocking loses no edges. This is the only step that can grow faster than the
   input: it scales with replicated members times blocks.
5. The connected components of all edges are the duplicate clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.collisions import EDGE_SCHEMA, roots_of_guests, roots_within_blocks
from stakefile.llm.minhash import MinHashConfig
from stakefile.operators.components import connected_components
from stakefile.operators.grouping import union_all
from stakefile.operators.joins import lookup_join, bloom_filter_rows, bloom_anti_join
from stakefile.runtime import checkpoint_to_storage, get_task_count

DOCS_PER_BLOCK = 500
# When sizing blocks, each multiple of this many bytes of text counts as one extra document.
_BYTES_PER_DOC = 20_000
_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
)


def mark_near_duplicates(
    docs: DataFrame,
    likeness: MinHashConfig = MinHashConfig(),
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the cluster) and `kept` per row.

    Words are split on ASCII whitespace, and texts are compared in full regardless of length.
    Texts that are null or have no words never match. Rows with a null id never match and are kept.
    Rows that share an id are treated as one document, which can match through any of its texts. The
    similarity threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    sketches = _compute_sketches(docs, likeness)
    duplicates = _find_duplicate_components(docs, sketches, likeness, docs_per_block)
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), duplicates, "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: MinHashConfig = MinHashConfig(),
    docs_per_block: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` marks as kept, with all their columns."""
    duplicates = _find_duplicate_components(
        docs, _compute_sketches(docs, likeness), likeness, docs_per_block
    )
    keyed_df = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    return bloom_anti_join(
        keyed_df, checkpoint_to_storage(duplicates), "doc_id"
    ).select("row.*")


def _compute_sketches(docs: DataFrame, likeness: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_counts, digests, signatures = [], [], []
            for shingles in likeness.shingle_sets(batch["text"]):
                shingle_counts.append(len(shingles))
                digests.append(xxh3_128_digest(shingles))
                signatures.append(likeness.signature(shingles))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.array(shingle_counts, np.int64),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": pa.array(signatures, pa.list_(pa.int64())),
                }
            )

    return checkpoint_to_storage(
        _select_texts(docs).mapInArrow(sketch_batches, _SKETCH_SCHEMA)
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text")


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, likeness: MinHashConfig, docs_per_block: int
) -> DataFrame:
    """Return `doc_id` and `component_id` for every document connected to one with a smaller id."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = checkpoint_to_storage(
        valid_sketches.groupBy("digest").agg(
            *to_aliased_columns(
                root="min(doc_id)", copies="count(*)", signature="first(signature)"
            )
        )
    )
    duplicate_sets = distinct_sets.filter("copies > 1").drop("signature")
    exact_edges = lookup_join(
        valid_sketches.select("doc_id", "digest"),
        duplicate_sets,
        "digest",
        row_cnt="copies",
    )

    postings = distinct_sets.selectExpr("root AS doc_id", "explode(signature) AS token")
    memberships = _build_memberships(
        _select_prefix_postings(postings, likeness.min_collisions)
    )
    near_edges = _find_duplicate_edges(
        _assign_blocks(memberships, _select_texts(docs), docs_per_block), likeness
    )

    labels = connected_components(
        union_all(exact_edges, near_edges).selectExpr("doc_id AS a", "root AS b")
    )
    component_ids = checkpoint_to_storage(
        labels.groupBy("component").agg(
            *to_aliased_columns(component_id="min(node)", nodes="count(*)")
        )
    )
    return (
        lookup_join(labels, component_ids, "component", row_cnt="nodes")
        .filter("node != component_id")
        .selectExpr("node AS doc_id", "component_id")
    )


def _select_prefix_postings(postings: DataFrame, min_collisions: int) -> DataFrame:
    """Return postings for each document's rarest shared tokens.

    The `centrality` column scores how frequent the document's tokens are across the corpus.
    """
    shared_tokens = checkpoint_to_storage(
        postings.groupBy("token")
        .agg(*to_aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    return checkpoint_to_storage(
        lookup_join(postings, shared_tokens, "token", row_cnt="holders")
        .filter("holders IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            *to_aliased_columns(
                centrality="sum(ceil(log2(holders)))",
                tokens="sort_array(collect_list(struct(holders, token))).token",
            )
        )
        .filter(f"size(tokens) >= {min_collisions}")
        .selectExpr(
            "doc_id",
            "centrality",
            f"explode(slice(tokens, 1, size(tokens) - {min_collisions - 1})) AS token",
        )
    )


def _build_memberships(prefix_postings: DataFrame) -> DataFrame:
    """Group each document's `prefix` tokens by the `leader` of their posting lists."""
    leaders = checkpoint_to_storage(
        prefix_postings.groupBy("token")
        .agg(
            *to_aliased_columns(
                listed="count(*)", leader="min(struct(-centrality, doc_id)).doc_id"
            )
        )
        .filter("listed > 1")
    )
    return checkpoint_to_storage(
        lookup_join(prefix_postings, leaders, "token", row_cnt="listed")
        .filter("leader IS NOT NULL")
        .groupBy("leader", "doc_id")
        .agg(*to_aliased_columns(prefix="collect_list(token)"))
    )


def _assign_blocks(
    memberships: DataFrame, texts: DataFrame, docs_per_block: int
) -> DataFrame:
    """Add each member's text, its `block` and the number of `blocks` in its neighbourhood.

    The leader is replicated to every block, so its near duplicates are connected through it even
    when they are in different blocks.
    """
    candidate_texts = bloom_filter_rows(texts, memberships, "doc_id").distinct()
    members = checkpoint_to_storage(memberships.join(candidate_texts, "doc_id"))
    block_count_expr = (
        f"ceil(sum(1 + octet_length(text) DIV {_BYTES_PER_DOC}) / {docs_per_block})"
    )
    sizes = checkpoint_to_storage(
        members.groupBy("leader").agg(
            *to_aliased_columns(size="count(*)", blocks=block_count_expr)
        )
    )
    block_ids_expr = "IF(doc_id = leader, sequence(0, blocks - 1), array(pmod(xxhash64(text), blocks)))"
    return checkpoint_to_storage(
        lookup_join(members, sizes, "leader", row_cnt="size").selectExpr(
            "leader",
            "doc_id",
            "prefix",
            "text",
            "blocks",
            f"explode({block_ids_expr}) AS block",
        )
    )


def _find_duplicate_edges(members: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Return (`doc_id`, `root`) edges that connect all near duplicates in each neighbourhood."""
    local_members = members.selectExpr("*", "doc_id AS root", "false AS is_guest")
    roots = checkpoint_to_storage(
        _map_blocks(local_members, partial(roots_within_blocks, likeness=likeness))
    )

    target_blocks_expr = "IF(root = leader, array(home), sequence(0, blocks - 1))"
    replicated_members = (
        members.filter("blocks > 1 AND doc_id != leader")
        .withColumnRenamed("block", "home")
        .join(roots, ["leader", "doc_id"])
        .selectExpr("*", f"explode({target_blocks_expr}) AS block")
        .selectExpr("*", "block != home AS is_guest")
    )
    return roots.union(
        _map_blocks(replicated_members, partial(roots_of_guests, likeness=likeness))
    )


def _map_blocks(
    members: DataFrame,
    join_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    return (
        members.repartition(get_task_count(members.sparkSession), "leader", "block")
        .sortWithinPartitions("leader", "block", "is_guest", "doc_id")
        .mapInArrow(join_fn, EDGE_SCHEMA)
    )
