"""Tests for language model token counts, probability normalisation and held-out likelihood."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from bankmart.llm import queries
from bankmart.llm.language_model import LanguageModel, LanguageModelConfig
from bankmart.llm.log_bilinear import Network
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

TINY_SETTINGS = LanguageModelConfig(
    own_classes=5, ending_classes=3, context_tokens=8, common_tokens=10
)


def tokens(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def compute_expected_unigram_stats(text: str | None, counts: Counter) -> tuple:
    total = counts.total() + len(counts) + 1
    score = sum(log10((counts[token] + 1) / total) for token in tokens(text))
    return (
        len(tokens(text)),
        sum(token in counts for token in tokens(text)),
        pytest.approx(score, rel=1e-9),
    )


def test_contrastive_gradient_matches_finite_differences():
    network = Network(6, 2, 3, np.full(4, 0.25))
    rng = np.random.default_rng(0)
    params = rng.normal(0, 0.5, len(network.initial()))
    contexts = rng.integers(6, size=(9, 2))
    targets = rng.integers(4, size=9)
    noise = np.array([0, 2, 2])

    def log_likelihood(values: np.ndarray) -> float:
        weights = network.split(values)
        scores = (
            weights.symbols[contexts].reshape(9, -1)
            @ weights.positions
            @ weights.classes.T
            + weights.biases
        )
        logits = scores - np.log(len(noise))
        return (
            -np.logaddexp(0, -logits[np.arange(9), targets]).sum()
            - np.logaddexp(0, logits[:, noise]).sum()
        )

    gradient = np.zeros_like(params)
    network.add_gradient(
        network.split(gradient), network.split(params), contexts, targets, noise
    )
    steps = np.eye(len(params)) * 1e-6
    numerical_gradient = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in steps
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("spread", [0.5, 8])
def test_probabilities_match_softmax_even_with_extreme_weights(spread):
    network = Network(6, 2, 3, np.array([0.1, 0.2, 0.3, 0.4]))
    rng = np.random.default_rng(1)
    params = rng.normal(0, spread, len(network.initial()))
    contexts = rng.integers(6, size=(600, 2))
    targets = rng.integers(4, size=600)
    weights = network.split(params)
    scores = (
        weights.symbols[contexts].reshape(600, -1)
        @ weights.positions
        @ weights.classes.T
    )
    scores += weights.biases + np.log(network.prior)
    expected = scores[np.arange(600), targets] - np.logaddexp.reduce(scores, axis=1)
    assert network.log_probabilities(params, contexts, targets) == pytest.approx(
        expected, rel=1e-4, abs=1e-3
    )


def test_next_token_probabilities_sum_to_one(spark):
    texts = [generate_text(seed, 50, vocabulary=40) for seed in range(40)]
    model = LanguageModel.fit(documents(spark, texts), TINY_SETTINGS)
    vocabulary = model.vocabulary
    counts = dict(model.counts.collect())
    unseen_tokens = [
        f"unseen{suffix}" for suffix in [*vocabulary.endings.to_pylist(), "??"]
    ]
    total = 0
    for token in [*counts, *unseen_tokens]:
        _, _, _, contexts, classes = vocabulary.tokens(
            pa.array([f"{texts[0][:8]} {token}"])
        )
        class_probability = np.exp(
            vocabulary.network().log_probabilities(model.weights, contexts, classes)[1]
        )
        total += (
            class_probability
            * (counts.get(token, 0) + 1)
            / vocabulary.class_sizes[classes[1]]
        )
    assert total == pytest.approx(1, abs=1e-5)


def test_model_learns_word_order_and_scores_identically_after_reload(spark, tmp_path):
    cycle = [f"w{n}" for n in range(12)] * 40
    model = LanguageModel.fit(
        documents(spark, [" ".join(cycle[n % 12 : 200 + n]) for n in range(200)])
    )
    texts = [" ".join(cycle[:60]), " ".join(random.Random(0).sample(cycle[:60], 60))]
    ordered, shuffled = model.score(documents(spark, texts)).orderBy("doc_id").collect()
    assert (
        ordered.score > ordered.base_score / 3 and shuffled.score < shuffled.base_score
    )
    model.save(str(tmp_path))
    rescored_df = LanguageModel.load(spark, str(tmp_path)).score(
        documents(spark, texts)
    )
    assert rescored_df.orderBy("doc_id").collect() == [ordered, shuffled]


@pytest.mark.parametrize(
    "training",
    [[], [None, "", "A b\x0bÉ é", "x" * 5_000, *[generate_text(1, 900, 300)] * 2]],
    ids=["none", "odd"],
)
def test_unigram_counts_are_exact_including_rare_tokens(
    spark, without_broadcasts, training
):
    model = LanguageModel.fit(
        with_clashing_columns(documents(spark, training)), TINY_SETTINGS
    )
    counts = Counter(token for text in training for token in tokens(text))
    rows = [
        (1, None),
        (2, " \n"),
        (3, "a É new"),
        (3, "a É new"),
        (None, "x" * 5_000),
        (4, generate_text(2, 300_000, 400)),
    ]
    scored = model.score(with_clashing_columns(documents(spark, rows))).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
        ) == compute_expected_unigram_stats(dict(rows)[row.doc_id], counts)
        assert -np.inf < row.score < 0
    assert model.score(documents(spark, [])).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, larger_data_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(larger_data_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for token in tokens(text)
    )
    rows = queries.document_likelihoods(spark, larger_data_dir).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    for row in held_out_rows:
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
        ) == compute_expected_unigram_stats(texts[row.doc_id], counts)
        assert row.train_tokens == counts.total()
    assert (
        sum(row.score - row.base_score for row in held_out_rows)
        / sum(row.n_tokens for row in held_out_rows)
        > 0.1
    )
