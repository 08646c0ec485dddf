"""Inverted-index similarity join within a block of documents small enough for one task.

A probe merges the short posting lists for its prefix tokens and skips the long ones. Tokens with
long lists are only checked, via signatures, for the candidates that the merge produces. Entries
already in the probe's connected component are also skipped, so a block of near-duplicates costs
one set comparison per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stakefile.llm.minhash import MinHashConfig

EDGE_SCHEMA = "leader bigint, doc_id bigint, root bigint"
_ROWS_PER_BATCH = 10_000


class BlockMember(NamedTuple):
    """A document assigned to a block. `root` is a document it is known to be connected to."""

    leader: int
    block: int
    is_guest: bool
    doc_id: int
    root: int
    prefix: list[int]
    shingles: np.ndarray


class Block:
    """An inverted index over a block of documents, with their connected component `roots`."""

    def __init__(self, members: list[BlockMember], likeness: MinHashConfig) -> None:
        self.members, self.likeness = members, likeness
        self.roots = np.array([member.root for member in members])
        self._sizes = np.array([len(member.shingles) for member in members])
        self._signatures = np.array(
            [likeness.signature(member.shingles) for member in members]
        )
        postings = defaultdict(list)
        for idx, member in enumerate(members):
            for token in member.prefix:
                postings[token].append(idx)
        self._postings = {
            token: np.array(indices) for token, indices in postings.items()
        }

    def connect(self) -> None:
        """Union each member with its earlier near-duplicates, preferring the leader as root."""
        for idx, member in enumerate(self.members):
            own_root = self.roots[idx]
            merged = [
                own_root,
                *self.linked_roots(member._replace(root=own_root), before=idx),
            ]
            if len(merged) > 1:
                root = member.leader if member.leader in merged else min(merged)
                self.roots[np.isin(self.roots, merged)] = root

    def linked_roots(self, probe: BlockMember, before: int | None = None) -> list[int]:
        """Return the roots of other components that contain a near-duplicate of the probe."""
        is_candidate = np.zeros(len(self.members), bool)
        for token in self._postings.keys() & probe.prefix:
            is_candidate[self._postings[token]] = True
        size = len(probe.shingles)
        percent = self.likeness.min_percent
        is_candidate &= self.roots != probe.root
        is_candidate &= 100 * np.minimum(self._sizes, size) >= percent * np.maximum(
            self._sizes, size
        )
        candidates = np.flatnonzero(is_candidate[:before])
        if not len(candidates):
            return []

        signature = self.likeness.signature(probe.shingles)
        collisions = (self._signatures[candidates] == signature).sum(axis=1)
        if collisions.max() < self.likeness.min_collisions:
            return []
        best = candidates[collisions.argmax()]
        matched_roots = self._confirmed(probe, np.array([best]))
        remaining = candidates[
            (collisions >= self.likeness.min_collisions) & (candidates != best)
        ]
        return matched_roots + self._confirmed(
            probe, remaining[~np.isin(self.roots[remaining], matched_roots)]
        )

    def _confirmed(self, probe: BlockMember, indices: np.ndarray) -> list[int]:
        """Verify candidates by exact Jaccard similarity and return the roots of those that pass."""
        if not len(indices):
            return []
        probe_shingles = probe.shingles
        sizes = self._sizes[indices]
        other_shingles = np.concatenate([self.members[idx].shingles for idx in indices])
        is_shared = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, other_shingles), mode="clip"
            )
            == other_shingles
        )
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        is_similar = 100 * overlap >= self.likeness.min_percent * (
            sizes + len(probe_shingles) - overlap
        )
        return sorted(set(self.roots[indices[is_similar]].tolist()))


def roots_within_blocks(
    batches: Iterator[pa.RecordBatch], likeness: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Connect the near-duplicates within each block and emit every member with its root."""

    def iter_edges() -> Iterator[tuple[int, int, int]]:
        for _, members in groupby(
            _iter_members(batches, likeness), key=lambda member: member[:2]
        ):
            block = Block(list(members), likeness)
            block.connect()
            for member, root in zip(block.members, block.roots.tolist()):
                yield member.leader, member.doc_id, root

    return _to_record_batches(iter_edges())


def roots_of_guests(
    batches: Iterator[pa.RecordBatch], likeness: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    """Emit an edge from each guest (probe-side document) to every root it matches in a block.

    Guests are streamed rather than held in memory.
    """

    def iter_edges() -> Iterator[tuple[int, int, int]]:
        for _, members in groupby(
            _iter_members(batches, likeness), key=lambda member: member[:2]
        ):
            build_side, block = [], None
            for member in members:
                if member.is_guest:
                    block = block or Block(build_side, likeness)
                    for root in block.linked_roots(member):
                        yield member.leader, member.doc_id, root
                else:
                    build_side.append(member)

    return _to_record_batches(iter_edges())


def _iter_members(
    batches: Iterator[pa.RecordBatch], likeness: MinHashConfig
) -> Iterator[BlockMember]:
    for batch in batches:
        columns = [batch[name].to_pylist() for name in BlockMember._fields[:-1]]
        members = map(BlockMember, *columns, likeness.shingle_sets(batch["text"]))
        yield from (member for member in members if len(member.shingles))


def _to_record_batches(
    edges: Iterator[tuple[int, int, int]],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(edges, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), ["leader", "doc_id", "root"]
        )
