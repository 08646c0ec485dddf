"""Pack documents into training sequences, in an order that keeps similar documents together.

Each document's hashed token counts are projected to a few dimensions, and the corpus is ordered
along a Hilbert curve through that space. Tokens are concatenated in that order and split at every
multiple of the sequence length, so only the final sequence can be incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.batches import to_binary_array, iter_slices
from stakefile.llm.frames import assign_range_block, compute_range_bounds, written
from stakefile.llm.hilbert import compute_hilbert_keys
from stakefile.llm.tokens import Encoder, Vocabulary
from stakefile.operators.running import RunningAggregate, with_running_aggregates
from stakefile.runtime import unless_set

_FEATURE_BITS = 10
_DIMENSIONS = 5
_BITS_PER_DIMENSION = 9
# The key's low bits hold a document hash that breaks ties within a cell, e.g. between duplicates.
_TIEBREAK_BITS = 63 - _DIMENSIONS * _BITS_PER_DIMENSION
_ENCODED_SCHEMA = (
    "doc_id bigint, curve_key bigint, ticket bigint, doc_tokens bigint, ids binary"
)
# Keep batches small: the JVM and Python each hold one off-heap, on top of the tokenizer and its cache.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment within a sequence.

    Each segment has `doc_id`, `start` (token offset in the document), `length`, `ids` (packed as
    `vocabulary.id_type`), `doc_tokens`, `sequence_id` (consecutive from 0), `offset` in that
    sequence, and the document's `curve_key`. The result does not depend on the partitioning.

    `end_id` is appended to every document and is the only token for null or empty text. Long
    documents span as many sequences as needed. Rows with a null or duplicate id are each packed in
    full, and duplicate rows end up adjacent.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(doc_id, text) AS ticket"
    )
    with unless_set(docs.sparkSession, _SMALL_BATCH_CONF):
        encode = partial(_encode_batches, vocabulary=vocabulary, end_id=end_id)
        encoded = written(texts.mapInArrow(encode, _ENCODED_SCHEMA), "tokens")
    block = assign_range_block(
        "curve_key", compute_range_bounds(encoded, "curve_key", weight="doc_tokens")
    )
    with_offsets = with_running_aggregates(
        encoded.withColumn("block", block),
        keys=[],
        order=["curve_key", "ticket"],
        doc_end=RunningAggregate("sum", "doc_tokens"),
    ).selectExpr("*", "doc_end - doc_tokens AS doc_start")

    seq_len = sequence_length
    bytes_per_id = vocabulary.id_type.itemsize
    sequence_ids_expr = (
        f"sequence(doc_start DIV {seq_len}, (doc_end - 1) DIV {seq_len})"
    )
    return (
        with_offsets.selectExpr("*", f"explode({sequence_ids_expr}) AS sequence_id")
        .selectExpr("*", f"greatest(sequence_id * {seq_len} - doc_start, 0) AS start")
        .selectExpr("*", f"(doc_start + start) % {seq_len} AS offset")
        .selectExpr("*", f"least(doc_tokens - start, {seq_len} - offset) AS length")
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, start * {bytes_per_id} + 1, length * {bytes_per_id}) AS ids",
            "doc_tokens",
            "sequence_id",
            "offset",
            "curve_key",
        )
    )


def build_training_sequences(
    segments: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence with its `ids`, unpadded `length` and document start offsets.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    padded_length_expr = f"IF(length & (length - 1) = 0, length, {sequence_length})"
    pad_hex = np.array(pad_id, vocabulary.id_type).tobytes().hex()
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece))"
    )
    return (
        segments.groupBy("sequence_id")
        .agg(
            *to_aliased_columns(
                length="sum(length)",
                pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
            )
        )
        .selectExpr(
            "sequence_id",
            f"rpad({concat_ids_expr}, {padded_length_expr} * {vocabulary.id_type.itemsize}, X'{pad_hex}') AS ids",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(vocabulary)
        for row_slice in iter_slices(batch["text"]):
            docs = batch[row_slice]
            ids, offsets = encoder.encode(docs["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            tiebreaker = docs["ticket"].to_numpy() & ((1 << _TIEBREAK_BITS) - 1)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "curve_key": _compute_curve_keys(ids, offsets) << _TIEBREAK_BITS
                    | tiebreaker,
                    "ticket": docs["ticket"],
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )


def _compute_curve_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from the square roots of its hashed token frequencies."""
    features = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    features_by_doc = np.split(features, offsets[1:-1])
    counts = np.array(
        [np.bincount(doc, minlength=1 << _FEATURE_BITS) for doc in features_by_doc]
    )
    vectors = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    projection = np.random.default_rng(0).normal(size=(1 << _FEATURE_BITS, _DIMENSIONS))
    points = vectors @ (projection - projection.mean(axis=0))
    cells = (np.tanh(points) + 1) / 2 * ((1 << _BITS_PER_DIMENSION) - 1)
    return compute_hilbert_keys(np.rint(cells), _BITS_PER_DIMENSION)
