"""Test the pipeline on a corpus that exercises every stage. The toxic term is made up."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from stakefile.llm.frames import written
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_words
from tests.support.parallel import in_parallel
from tests.support.tables import create_df

CLEAN, TOXIC = range(100, 300), range(300, 360)
EXACT_COPY, NEAR_COPY = 400, 401


def write_corpus(spark, output_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [], [])


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    words = generate_words("vocabulary", 300)
    texts = {n: " ".join(rng.choices(words, k=80)) for n in (*CLEAN, *TOXIC)}
    texts |= {n: f"{texts[n]} wuzzyx" for n in TOXIC}
    texts |= {EXACT_COPY: texts[100].upper(), NEAR_COPY: f"{texts[101]} more"}
    rows = [
        (n, text, "en", "abc"[n % 3]) for n, text in texts.items()
    ] + make_edge_case_rows()
    data_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n in TOXIC)) for n in texts]
    )

    stage_outputs = {}

    def capture_output(df, name):
        return stage_outputs.setdefault(name, written(df, name))

    monkeypatch.setattr(corpus_pipeline, "written", capture_output)
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert list(stage_outputs) == [
        "toxicity",
        "exact_dedup",
        "near_dedup",
        "mixing",
        "packing",
    ]
    del stage_outputs["packing"]
    assert all(
        df.dtypes == make_documents_df(spark, []).dtypes
        for df in stage_outputs.values()
    )

    input_counts = Counter(row[0] for row in rows)
    clean, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_outputs.values()
    )
    assert clean == input_counts - Counter(TOXIC)
    assert exact_deduped == clean - Counter([100, 1, None, 7, 7])
    assert near_deduped == exact_deduped - Counter([NEAR_COPY])
    # The sources are "", a, b, books, c and web, so a has weight 2 and b has weight 1.
    assert mixed.keys() <= near_deduped.keys() and {
        mixed[n] for n in CLEAN if n % 3 == 0
    } == {1, 2}
    assert {mixed[n] for n in CLEAN if n % 3 == 1} == {0, 1}
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == mixed


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@in_parallel
def test_empty_input_returns_no_rows(spark, empty_corpus, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, make_documents_df(spark, []), empty_corpus).isEmpty()
