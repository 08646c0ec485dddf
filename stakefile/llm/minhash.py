"""Word shingling and MinHash signatures, computed locally within a task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from stakefile.llm.batches import iter_slices, split_words

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2_048


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts are near-duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent`. The false negative rate is at most `miss_chance` for a
    pair exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 96
    miss_chance: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates for two sets to be compared."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            sum(probability <= self.miss_chance for probability in binomial_cdf), 1
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                2**32, size=self.coordinates, dtype=np.uint32
            )
            | 1
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than `shingle_words` words becomes a single shingle, and a text with no
        words has no shingles.
        """
        for chunk in iter_slices(texts):
            words = split_words(texts[chunk])
            vocab_hashes = np.array(
                [xxh3_64_intdigest(w.lower()) for w in words.vocabulary], np.uint64
            )
            for word_hashes in np.split(
                vocab_hashes[words.indices], words.offsets[1:-1]
            ):
                width = min(self.shingle_words, len(word_hashes))
                shingles = np.zeros(
                    len(word_hashes) and len(word_hashes) - width + 1, np.uint64
                )
                for shift in range(width):
                    shingles = (
                        shingles * _ODD_MULTIPLIER
                        + word_hashes[shift : shift + len(shingles)]
                    )
                shingles.sort()
                yield np.append(
                    shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]
                )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one token per coordinate, encoding the coordinate and its minimum-hash shingle.

        Tokens are derived from the full shingle rather than the minimum hash value, because minima
        cluster near zero and would collide by chance in a large corpus. An empty set has no tokens.
        """
        min_shingles = shingles[:0]
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            candidates = np.append(
                min_shingles, shingles[start : start + _SHINGLES_PER_BATCH]
            )
            hashes = self._multipliers[:, None] * (candidates >> 32).astype(np.uint32)
            min_shingles = candidates[hashes.argmin(axis=1)]
        return min_shingles.view(np.int64) + np.arange(len(min_shingles))
