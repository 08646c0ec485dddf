"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakefile.functions.sql import to_aliased_columns
from stakefile.llm.exact_dedup import mark_exact_duplicates
from stakefile.llm.licences import scan_licences
from stakefile.llm.minhash import MinHashConfig
from stakefile.llm.mixing import plan_mix, assign_cyclic_weights
from stakefile.llm.near_dedup import mark_near_duplicates
from stakefile.llm.packing import pack_documents
from stakefile.llm.pii import detect_pii
from stakefile.llm.pii_labelers import PII_TYPES
from stakefile.llm.tokens import Vocabulary
from stakefile.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity_filter
from stakefile.llm.url_filter import build_keyword_blocklist, classify_urls
from stakefile.runtime import create_local_df

# Holdout set: a quarter of the documents, whose labels are reserved for model evaluation.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
SOURCE_WEIGHTS = (5, 2, 1)
# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity.

    `predicted` uses the default threshold, while `rejected` uses the document's own `threshold`.
    """
    docs = read_table(spark, data_dir, "documents")
    scored = fit_toxicity_filter(docs, read_training_labels(spark, data_dir)).judge(
        docs
    )
    return scored.selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {DEFAULT_THRESHOLD}D) AS predicted",
        "threshold",
        "rejected",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document segment's position in the 1024-token sequences, with its checksum."""
    vocabulary = Vocabulary.load(tokenizer)
    id_type = vocabulary.id_type

    @F.arrow_udf("bigint")
    def checksum(packed_ids: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids, id_type).astype("<u4") for ids in np.asarray(packed_ids)
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    segments = pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return segments.withColumn("ids", checksum("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the best-matching passage."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity on three-word shingles."""
    minhash_config = MinHashConfig(shingle_words=3, min_percent=85)
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), minhash_config
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Report the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, weights)).report()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as a string, plus counts and a hash of `certain` spans."""

    def format_spans(spans_col: str) -> str:
        return f"concat_ws(',', transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    count_exprs = {
        f"n_{pii_type.name}": f"bigint(size(filter(base, span -> span.kind = '{pii_type.name}')))"
        for pii_type in PII_TYPES
        if pii_type.certain
    }
    spans_df = detect_pii(read_table(spark, data_dir, "documents")).spans()
    return spans_df.selectExpr(
        "*", "filter(spans, span -> span.certain) AS base"
    ).select(
        "doc_id",
        *to_aliased_columns(
            **count_exprs,
            base_sha256=f"sha2({format_spans('base')}, 256)",
            spans=format_spans("spans"),
        ),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Classify each page by the URL rules, falling back to the domain keyword blocklist."""
    pages = read_table(spark, data_dir, "pages")
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    rules_df = create_local_df(spark, rows, "verdict string, host string, path string")
    return classify_urls(pages, rules_df, build_keyword_blocklist(pages))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact-duplicate documents and mark which one is kept."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))
