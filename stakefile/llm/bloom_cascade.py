"""A cascade of Bloom filters: exact membership for a known universe (Larisch et al., S&P 2017).

The first level stores the member keys. The second stores the first level's false positives from
the universe, the third stores the members that are false positives of the second, and so on until
a level has no false positives. The first level that rejects a key determines its membership.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stakefile.functions.sql import to_aliased_columns
from stakefile.runtime import checkpoint_to_storage

# Gives a false positive rate of about 1 in 2,000, so each level is far smaller than the last.
BITS_PER_KEY = 16
# Maximum cascade size sent to the executors at a time. Enough for over 100 million keys.
MAX_BYTES = 256 << 20


class CascadeTooLarge(ValueError):
    """Raised when a cascade would exceed the size limit for sending it to the executors."""


@dataclass(frozen=True)
class _HashPartition:
    """The partition of keys for which `hash(key) % modulus == remainder`."""

    modulus: int = 1
    remainder: int = 0

    def holds(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.modulus)) == self.remainder

    def halves(self) -> list[_HashPartition]:
        return [
            _HashPartition(2 * self.modulus, self.remainder + offset)
            for offset in (0, self.modulus)
        ]


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    probes: int
    seed: int

    def passes(self, keys: pa.Array) -> np.ndarray:
        word_indices, bit_masks = _compute_bit_positions(
            keys, len(self.words), self.probes, self.seed
        )
        return (self.words[word_indices] & bit_masks != 0).all(axis=1)

    def passing(self, keys_df: DataFrame) -> DataFrame:
        might_contain = F.arrow_udf(
            lambda batch: pa.array(self.passes(batch)), "boolean"
        )
        return keys_df.filter(might_contain("key"))


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask. Keys outside the universe may be false positives."""
        is_member = np.zeros(len(keys), bool)
        candidate_indices = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            candidate_indices = candidate_indices[
                level.passes(keys.take(candidate_indices))
            ]
            is_member[candidate_indices] = depth % 2 == 0
        return is_member

    def listed_among(self, keys: Column) -> Column:
        """Filter an array column to its member keys. Arrays and their elements must not be null."""

        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            is_member = self.contains(flat_keys)
            offsets = np.cumsum(np.r_[0, arrays.value_lengths()])
            return pa.ListArray.from_arrays(
                np.cumsum(np.r_[0, is_member])[offsets], flat_keys.filter(is_member)
            )

        return F.arrow_udf(filter_members, "array<string>")(keys)


def with_matching_keys(
    df: DataFrame,
    keys: Column,
    lookup_df: DataFrame,
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add a `listed` column with the elements of `keys` found in `lookup_df.key`, in any order.

    The lookup table may be of any size. The keys are repeatedly split in two by hash until each
    partition's cascade fits in `max_bytes`. The cascades are then applied one after another,
    without shuffling `df`.
    """
    if 8 * _compute_word_count(1, bits_per_key) > max_bytes:
        raise CascadeTooLarge(f"{max_bytes} bytes cannot hold even one key")
    universe_df = df.select(F.explode(keys).alias("key"))
    result_df = df.withColumn("listed", F.array().cast("array<string>"))
    pending_partitions = [_HashPartition()]
    while pending_partitions:
        partition = pending_partitions.pop()
        in_partition = partition.holds(F.col("key"))
        try:
            cascade = build_cascade(
                lookup_df.filter(in_partition),
                universe_df.filter(in_partition),
                bits_per_key,
                max_bytes,
            )
        except CascadeTooLarge:
            pending_partitions += partition.halves()
            continue
        matched_keys = cascade.listed_among(F.filter(keys, partition.holds))
        result_df = result_df.withColumn("listed", F.concat("listed", matched_keys))
        if pending_partitions:
            # Truncate the lineage, or the final job would ship every partition's cascade at once.
            result_df = checkpoint_to_storage(result_df)
    return result_df


def build_cascade(
    lookup_df: DataFrame,
    universe_df: DataFrame,
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = MAX_BYTES,
) -> BloomCascade:
    """Build a cascade over `lookup_df` that is exact for every `key` in `universe_df`.

    Keys are strings and may contain duplicates. The universe is scanned once, and only the keys
    that pass the first level are shuffled. The cascade's size scales with the lookup table;
    `CascadeTooLarge` is raised before it exceeds `max_bytes`.
    """
    members_df = checkpoint_to_storage(lookup_df.select("key").distinct())
    non_members_df = universe_df.select("key")
    levels: list[BloomFilter] = []
    while num_keys := members_df.count():
        num_words = _compute_word_count(num_keys, bits_per_key)
        if 8 * num_words + sum(level.words.nbytes for level in levels) > max_bytes:
            raise CascadeTooLarge(f"the list needs more than {max_bytes} bytes")
        level = _build_filter(
            members_df, num_words, probes=max(bits_per_key // 2, 1), seed=len(levels)
        )
        false_positives_df = level.passing(non_members_df)
        if not levels:
            false_positives_df = checkpoint_to_storage(
                false_positives_df.distinct()
            ).join(members_df, "key", "left_anti")
        levels.append(level)
        members_df, non_members_df = (
            checkpoint_to_storage(false_positives_df),
            members_df,
        )
    return BloomCascade(tuple(levels))


def _compute_word_count(num_keys: int, bits_per_key: int) -> int:
    return num_keys * bits_per_key // 64 + 1


def _build_filter(
    members_df: DataFrame, num_words: int, probes: int, seed: int
) -> BloomFilter:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, bit_masks = _compute_bit_positions(
                batch["key"], num_words, probes, seed
            )
            yield pa.record_batch(
                {"word": word_indices.ravel(), "bit": bit_masks.ravel()}
            )

    bits_df = members_df.mapInArrow(hash_batches, "word bigint, bit bigint")
    words_table = (
        bits_df.groupBy("word").agg(*to_aliased_columns(bits="bit_or(bit)")).toArrow()
    )
    bloom_filter = BloomFilter(np.zeros(num_words, np.int64), probes, seed)
    bloom_filter.words[words_table["word"].to_numpy()] = words_table["bits"].to_numpy()
    return bloom_filter


def _compute_bit_positions(
    keys: pa.Array, num_words: int, probes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and the bit mask for each key and probe."""
    hashes = np.array(
        [xxh3_64_intdigest(key, seed) for key in np.asarray(keys)], np.uint64
    )
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=probes, dtype=np.uint64) | 1
    )
    positions = ((hashes[:, None] * multipliers >> 24) % (64 * num_words)).astype(
        np.int64
    )
    return positions >> 6, 1 << (positions & 63)
