"""Tests for the toxicity classifier's held-out accuracy. All texts, including insults, are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from bankmart.llm import queries
from bankmart.llm.boosting import CalibratedTrees, fit_isotonic
from bankmart.llm.toxicity import ToxicityModel
from tests.helpers import make_df
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
LABELED_REMARKS = [
    ("you idiot", 1),
    ("Grubnix{}!", 1),
    ("the idiot in the novel", 0),
    ("thank you", 0),
    ("", 0),
    ("", 0),
]


def make_text_with_remark(seed: int, remark: str) -> str:
    return f"{generate_text(seed, 10 + seed % 50)} {remark} {generate_text(-seed, 10)}"


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    remarks = [LABELED_REMARKS[n % len(LABELED_REMARKS)] for n in range(600)]
    texts = [
        make_text_with_remark(n, remark.format(generate_text(n, 1)))
        for n, (remark, _) in enumerate(remarks)
    ]
    texts += [f"{generate_text(7, 300)} you idiot"] * 300 + [None]
    labels = [
        *enumerate([toxic for _, toxic in remarks] + [1] * 300 + [0]),
        (0, 0),
        (None, 1),
        (2, None),
        (5_000, 1),
    ]
    return ToxicityModel.fit(
        with_clashing_columns(documents(spark, texts)),
        make_df(spark, LABELS_SCHEMA, labels),
    )


@pytest.mark.parametrize(
    "remark, toxic",
    [
        ("you IDIOT", 1),
        ("you 1d10t", 1),
        ("you i.d.i.o.t", 1),
        ("you idiooot", 1),
        ("grubnixnew", 1),
        *LABELED_REMARKS[2:5],
    ],
)
def test_predict_handles_word_proximity_obfuscation_and_learned_stems(
    model, remark, toxic
):
    scores = model.predict(
        pa.array([make_text_with_remark(seed, remark) for seed in range(1_000, 1_040)])
    ).to_numpy()
    assert ((scores >= 0.5) == toxic).all()


def test_model_scores_identically_after_reload(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    texts = pa.array(
        [
            make_text_with_remark(seed, remark.format("s"))
            for seed, (remark, _) in enumerate(LABELED_REMARKS)
        ]
    )
    assert ToxicityModel.load(spark, str(tmp_path)).predict(texts) == model.predict(
        texts
    )


def test_scoring_and_filtering_handle_edge_cases(spark, model):
    long_text = generate_text(1, 300_000)
    rows = [
        None,
        "",
        "...",
        long_text,
        f"{long_text} grubnix",
        (None, "you idiot"),
        (1, ""),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    scores = {row.text: row.toxicity for row in model.score(docs_df).collect()}
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1, 1, 2, 3]
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0.5)]
)
def test_too_few_labels_give_a_constant_score(spark, labels, score):
    model = ToxicityModel.fit(
        documents(spark, ["a", "b"]), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert model.predict(pa.array(["", "a", "you idiot"])).to_pylist() == [score] * 3


def test_isotonic_regression_pools_adjacent_violators():
    curve = fit_isotonic(np.array([1.0, 2, 3, 3, 4]), np.array([0.0, 1, 0, 0, 1]))
    assert np.interp([0, 1, 2, 3, 4, 5], *curve) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 1, 1]
    )


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.random((12_000, 3))
    true_probabilities = np.where(
        (features[:, 0] > 0.5) & (features[:, 1] > 0.5), 0.8, 0.1
    )
    labels = (rng.random(12_000) < true_probabilities) * 1.0
    model = CalibratedTrees.fit(features[:8_000], labels[:8_000], np.arange(8_000) % 3)
    assert (
        np.abs(model.predict(features[8_000:]) - true_probabilities[8_000:]).mean()
        < 0.04
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, larger_data_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_rows(larger_data_dir, "labels")
    }
    rows = queries.document_toxicity(spark, larger_data_dir).collect()
    labeled_predictions = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(read_sample_rows(larger_data_dir, "documents"))
    assert (
        np.mean([predicted for label, predicted in labeled_predictions if label]) >= 0.7
    )
    assert (
        np.mean([predicted for label, predicted in labeled_predictions if not label])
        <= 0.02
    )
