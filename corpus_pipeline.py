"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input schema, including any extra columns. Null text is treated as
empty, a null source or language forms its own group, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakefile.llm.exact_dedup import drop_exact_duplicates
from stakefile.llm.frames import written
from stakefile.llm.minhash import MinHashConfig
from stakefile.llm.mixing import plan_mix, assign_cyclic_weights
from stakefile.llm.near_dedup import drop_near_duplicates
from stakefile.llm.packing import pack_documents
from stakefile.llm.queries import SOURCE_WEIGHTS, read_table, read_training_labels
from stakefile.llm.tokens import Vocabulary
from stakefile.llm.toxicity import fit_toxicity_filter


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Duplicate rows are either all kept or all dropped.
    """
    return fit_toxicity_filter(docs, read_training_labels(spark, sf_dir)).keep_clean(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows collapse to one."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, min_percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words, emitting each row zero to three times."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the segments with their ids.

    Each copy of a repeated document is packed in full.
    """
    return pack_documents(docs, Vocabulary.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
