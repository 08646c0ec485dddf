"""Executor-side helpers for Arrow text batches: size-bounded slicing and vectorized splitting."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 6 << 20
# Minimum size counted per row, since some intermediate arrays have a fixed size per row.
_ROW_BYTES = 1 << 11


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, as flattened vocabulary indices with per-text offsets."""

    vocabulary: list[bytes]
    indices: np.ndarray
    offsets: np.ndarray


def iter_slices(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of `texts`, each exceeding `target_bytes` by at most one text."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _ROW_BYTES)
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        # Workers are reused, and Arrow's allocator would otherwise retain earlier tasks' memory.
        pa.default_memory_pool().release_unused()
        yield slice(start, end)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over `data`, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    offsets = word_lists.offsets.to_numpy()
    return TokenizedTexts(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist(),
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )
