"""Test the toxicity classifier on held-out texts. The toxic terms are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stakefile.llm import toxicity
from stakefile.llm.convnet import ConvNet, TrainingConfig, train
from stakefile.llm.queries import toxicity_scores
from stakefile.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    fit_toxicity_filter,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_words
from tests.support.tables import assert_same_rows, create_df, read_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = generate_words("vocabulary", 300)


def make_text_with(rng, *phrases):
    words = rng.choices(VOCABULARY, k=rng.randrange(5, 60))
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_labeled_examples(seed, count):
    rng = random.Random(seed)
    toxic_terms = [
        [rng.choice(["Zorch!", "wuzzyx"])] if n % 4 == 0 else [] for n in range(count)
    ]
    return [
        (100 + n, make_text_with(rng, *terms), len(terms))
        for n, terms in enumerate(toxic_terms)
    ]


@pytest.fixture(scope="module")
def fitted(spark):
    rows = make_labeled_examples(1, 400)
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (100, 0),
        (7, 0),
        (7, 0),
        (99_999, 1),
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, toxic) for doc_id, _, toxic in rows] + edge_case_labels,
    )
    return fit_toxicity_filter(
        make_documents_df(spark, [row[:2] for row in rows] + make_edge_case_rows()),
        labels_df,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(9, 3), (4, 2, 3), 4, 4, 1]
    net = ConvNet(np.arange(8), *(rng.normal(0, 0.3, shape) for shape in shapes))
    net.embeddings[0] = 0
    texts = [rng.integers(1, 9, (n, 4)) for n in (5, 0, 1, 9)]
    labels = np.array([1, 0, 0, 1])

    def compute_loss():
        offsets = np.cumsum([0, *map(len, texts)])
        activations, starts = net._convolve(
            net.embeddings[np.concatenate(texts)].sum(1), offsets
        )
        scores = net._decide(np.maximum.reduceat(activations, starts[:-1], axis=1).T)[1]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in net.gradients(texts, labels).items():
        direction = rng.normal(size=gradient.shape) * (getattr(net, name) != 0)
        loss_before = compute_loss()
        getattr(net, name)[...] += 1e-7 * direction
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3
        )


def test_wide_filters_learn_toxic_phrase_of_benign_words():
    rng = random.Random(2)
    labels = np.arange(1_500) % 2
    phrases = [["zorch", "off"], ["zorch off"]]
    texts = pa.array([make_text_with(rng, *phrases[label]) for label in labels])
    net = train(
        texts[:1_200], labels[:1_200], TrainingConfig(steps=1_500, embedding_rate=8)
    )
    assert ((net.scores(texts[1_200:]) > 0.5) == labels[1_200:]).mean() > 0.9


def test_classifies_unseen_texts_without_truncation(spark, fitted):
    rows = make_labeled_examples(3, 200) + [
        (1, " ".join(VOCABULARY * 200) + " wuzzyx", 1),
        (2, " ".join(VOCABULARY), 0),
    ]
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    predictions = fitted.judge(docs_df).select("doc_id", "rejected").collect()
    assert_same_rows(predictions, [(doc_id, bool(toxic)) for doc_id, _, toxic in rows])
    clean_df = fitted.keep_clean(docs_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(
        clean_df.select("doc_id", "text").collect(), [r[:2] for r in rows if not r[2]]
    )


def test_scores_edge_case_rows_from_text_only(spark, fitted):
    predictions = fitted.judge(
        make_documents_df(spark, make_edge_case_rows())
    ).collect()
    assert_same_rows(
        [row[:1] for row in predictions], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(0 < row.score < row.threshold == 0.3 for row in predictions)
    scores = {row.doc_id: row.score for row in predictions}
    assert scores[1] == scores[2] == scores[3] and scores[7] == pytest.approx(scores[8])


def test_calibrates_threshold_per_language(spark):
    groups = {"en": (0.05, 0.9, 50), "de": (0.455, 0.8, 50), None: (0.01, 0.125, 50)}
    rows = [
        (lang, toxic, score)
        for lang, (*scores, count) in (groups | {"rare": (0.6, 0.9, 1)}).items()
        for toxic, score in list(enumerate(scores)) * count
    ]
    scored_df = create_df(spark, "lang string, toxic int, score double", rows)
    thresholds_df = calibrate_thresholds(
        scored_df.selectExpr("*", "struct(lang) AS language")
    )
    thresholds = dict(thresholds_df.select("language.lang", "threshold").collect())
    assert thresholds == {"en": 0.3, "de": 0.46, None: 0.12, "rare": 0.3}


def test_training_sample_is_bounded_and_deduplicated(spark, monkeypatch):
    train_calls = []
    monkeypatch.setattr(
        toxicity, "train", lambda *args: train_calls.append(args) or train(*args)
    )
    rows = make_labeled_examples(4, 200) + [
        (1_000 + n, "wuzzyx", 1) for n in range(200)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows]
    )
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    fit_toxicity_filter(
        docs_df,
        labels_df,
        SampleLimits(texts=20, text_bytes=3_000),
        TrainingConfig(steps=1),
    )
    ((texts, toxic, _),) = train_calls
    for label in (0, 1):
        class_texts = texts.filter(toxic == label).to_pylist()
        assert (
            10 < len(class_texts) == len(set(class_texts)) <= 20
            and sum(map(len, class_texts)) <= 3_000
        )
        assert set(class_texts) <= {text for _, text, _ in rows}


def test_rejects_nothing_without_labels(spark):
    untrained_filter = fit_toxicity_filter(
        make_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert untrained_filter.judge(make_documents_df(spark, [])).isEmpty()
    assert untrained_filter.keep_clean(
        make_documents_df(spark, make_edge_case_rows())
    ).count() == len(make_edge_case_rows())


def test_precision_and_recall_on_held_out_sample(spark, sample_root):
    data_dir = sample_root / "sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = toxicity_scores(spark, str(data_dir)).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out)
    assert true_positives > 0.88 * sum(labels[row.doc_id] for row in held_out)
    assert true_positives > 0.88 * sum(row.predicted for row in held_out)
