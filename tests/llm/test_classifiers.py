"""Tests for the two compression-based classifiers on held-out data, and for training set sampling."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakemart.llm.quality_classifier import QualityClassifier
from lakemart.llm.queries import quality_scores, toxicity_scores
from lakemart.llm.toxicity import ToxicityClassifier
from lakemart.llm.training import Calibration, LabelledSample, sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df_with_ids,
)
from tests.support import create_dataframe, collect_sorted_rows

# Synthetic placeholders for toxic words.
INSULTS = ["zork", "blaggard", "wretchling", "grib", "snool"]


def insulting(rng, text):
    words = text.split()
    for _ in range(4):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([str, str.upper, "{}!".format])(rng.choice(INSULTS)),
        )
    return " ".join(words)


def cluttered(rng, text):
    """Append punctuation noise to each word to simulate low-quality text."""
    return " ".join(word + rng.choice(["~~", " ::", "==="]) for word in text.split())


def make_labelled_examples(seed, transform, transformed_label):
    rng = random.Random(seed)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(200)]
    texts = [
        transform(rng, text) if i % 4 == 0 else text for i, text in enumerate(texts)
    ]
    return texts, [
        transformed_label if i % 4 == 0 else 1 - transformed_label for i in range(200)
    ]


def make_labelled_sample(texts, labels):
    return LabelledSample(
        pa.array(texts, pa.string()), np.array(labels, np.int64), np.ones(len(labels))
    )


CLASSIFIER_CASES = [
    (ToxicityClassifier, insulting, 1),
    (QualityClassifier, cluttered, 0),
]


@pytest.mark.parametrize("classifier, change, label", CLASSIFIER_CASES)
def test_classifies_unseen_texts(spark, classifier, change, label):
    model = classifier.fit(
        make_labelled_sample(*make_labelled_examples(1, change, label))
    )
    texts, labels = make_labelled_examples(2, change, label)
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(make_documents_df(spark, texts)), "doc_id", "score"
        )
    ]
    assert sum(round(score) == label for score, label in zip(scores, labels)) >= 198
    assert scores == [model.score_texts(pa.array([text]))[0].as_py() for text in texts]


def test_end_of_long_text_affects_score():
    rng = random.Random(3)
    toxicity_model, quality_model = (
        classifier.fit(make_labelled_sample(*make_labelled_examples(1, *case)))
        for classifier, *case in CLASSIFIER_CASES
    )
    clean_text = generate_text(rng, 3000)
    toxic_text = " ".join(insulting(rng, generate_text(rng, 60)) for _ in range(10))
    assert np.round(
        toxicity_model.score_texts(pa.array([clean_text, f"{clean_text} {toxic_text}"]))
    ).tolist() == [0, 1]
    noisy_text = f"{clean_text} {cluttered(rng, generate_text(rng, 30_000))}"
    assert np.round(
        quality_model.score_texts(pa.array([clean_text, noisy_text]))
    ).tolist() == [1, 0]


@pytest.mark.parametrize("classifier, change, label", CLASSIFIER_CASES)
def test_scores_edge_case_rows(spark, classifier, change, label):
    model = classifier.fit(
        make_labelled_sample(*make_labelled_examples(1, change, label))
    )
    rows = [
        (doc_id, text)
        for text in [*EDGE_CASE_TEXTS, "long text " * 300_000]
        for doc_id in (None, 1, 1)
    ]
    result = (
        model.score(
            with_extra_columns(
                make_documents_df_with_ids(spark, rows), "score", "label"
            )
        )
        .select("score", "label")
        .collect()
    )
    assert len(result) == len(rows) and all(
        0 <= row.score <= 1 and row.label == "extra" for row in result
    )
    assert model.score(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("classifier", [ToxicityClassifier, QualityClassifier])
def test_handles_insufficient_training_data(spark, classifier):
    def fit_and_score(sample):
        return classifier.fit(sample).score_texts(pa.array(["some text"]))[0].as_py()

    assert (
        fit_and_score(
            LabelledSample.draw(
                make_documents_df(spark, []),
                create_dataframe(spark, "doc_id bigint, label int", []),
            )
        )
        == 0.5
    )
    assert (
        fit_and_score(make_labelled_sample(["a", "b c"], [0, 0]))
        < 0.5
        < fit_and_score(make_labelled_sample(["a", "b c"], [1, 1]))
    )
    assert (
        0
        <= fit_and_score(
            make_labelled_sample(
                ["", "a" * 50_000, " " * 9000, "b " * 4100], [0, 1, 0, 1]
            )
        )
        <= 1
    )


def test_training_sample_is_bounded_and_weighted(spark):
    texts = [f"text {i:05}" for i in range(1000)] + [
        "text 00001",
        "unlabelled",
        "x" * 5000,
    ]
    labels = [(doc_id, int(doc_id < 10)) for doc_id in range(1000)] + [
        (0, 1),
        (1000, 0),
        (1001, None),
        (None, 1),
    ]
    docs = make_documents_df(spark, texts)
    labels = create_dataframe(spark, "doc_id bigint, label int", labels)
    row_limited_sample = LabelledSample.draw(docs.union(docs), labels, max_rows=100)
    assert np.bincount(row_limited_sample.labels).tolist() == [50, 10]
    assert np.average(
        row_limited_sample.labels, weights=row_limited_sample.weights
    ) == pytest.approx(0.01)
    assert np.bincount(
        LabelledSample.draw(docs, labels, max_bytes=100).labels
    ).tolist() == [5, 5]


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 2, (20_000, 1))
    true_probabilities = sigmoid(features[:, 0] - 4)
    calibration = Calibration.fit(
        features,
        make_labelled_sample([""] * 20_000, rng.random(20_000) < true_probabilities),
        ridge=1.0,
    )
    assert np.abs(calibration(features) - true_probabilities).max() < 0.02


@pytest.mark.parametrize(
    "query, column", [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_accuracy(spark, data_dir, query, column):
    predictions = collect_by_id(query(spark, str(data_dir / "sf0.1")))
    held_out_rows = [
        row
        for row in read_sample_rows(data_dir / "sf0.1", "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]].predicted == label
                    for row in held_out_rows
                    if row[column] == label
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path, query):
    source_dir = data_dir / "sf0.001"
    labels = pq.read_table(source_dir / "labels.parquet")
    flipped_labels = [
        (
            row
            if zlib.crc32(b"%d" % row["doc_id"]) % 5
            else row | {name: 1 - row[name] for name in ("quality", "toxic")}
        )
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, str(source_dir))
    )
