"""Test that each model beats a simple baseline on held-out data and returns valid output for edge cases."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bankmart.jobs import learning
from bankmart.models import anomalies, classifier, holidays, segments, volume
from bankmart.plans.postings import convert_legs_to_roubles
from bankmart.queries import models
from bankmart.queries.defaults import read, create_scratch_warehouse
from bankmart.queries.loans_sql import DEDUP_DEAL_VERSIONS
from bankmart.queries.postings_sql import POSTING_LEGS_CONVERTED
from bankmart.tables import ACCOUNTS, DEALS, HOLIDAYS, POSTINGS, RATES
from tests.helpers import to_multiset, make_df, jan, run_sql


def query_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_uptake_model_beats_deal_type_baseline_on_held_out_deals(
    spark, larger_data_dir
):
    deals = query_to_pandas(
        larger_data_dir,
        f"""SELECT DISTINCT ON (deal_rk) deal_rk, deal_type_cd,
            coalesce(deal_start_date >= '2022-07-01', false) AS is_test,
            EXISTS (FROM loan_holiday h WHERE h.deal_rk = d.deal_rk) AS label
        FROM ({DEDUP_DEAL_VERSIONS}) d WHERE deal_rk IS NOT NULL ORDER BY effective_from_date""",
    )
    scores, metrics = holidays.score_uptake(
        *read(spark, larger_data_dir, DEALS, HOLIDAYS), models.TEST_DEALS_FROM
    )
    scored = deals.merge(scores.toPandas(), validate="one_to_one")
    assert len(scored) == len(deals) == scores.count()
    train = scored[~scored.is_test]
    test = scored[scored.is_test]
    baseline_scores = test.deal_type_cd.map(
        train.groupby("deal_type_cd").label.mean()
    ).fillna(train.label.mean())
    assert auc(test.score, test.label) > auc(baseline_scores, test.label)
    assert metrics.auc == pytest.approx(auc(test.score, test.label), abs=0.005)


def test_early_finish_model_beats_training_base_rate(spark, larger_data_dir):
    expected_sql = """SELECT deal_rk, effective_from_date, effective_from_date >= '2023-08-11', max(loan_holiday_finish_flg)
        FROM loan_holiday WHERE COLUMNS('deal_rk|effective_from_date|flg') IS NOT NULL GROUP BY ALL"""
    inputs = read(spark, larger_data_dir, HOLIDAYS, DEALS)
    scores, metrics = holidays.early_finish_scores(*inputs, models.TEST_HOLIDAYS_FROM)
    assert to_multiset(scores.drop("score")) == to_multiset(
        run_sql(larger_data_dir, expected_sql)[1]
    )
    scored = scores.toPandas()
    train = scored[~scored.is_test]
    test = scored[scored.is_test]
    assert metrics.error == pytest.approx(((test.score - test.label) ** 2).mean())
    assert metrics.baseline_error == pytest.approx(
        ((train.label.mean() - test.label) ** 2).mean()
    )
    assert metrics.error < 0.9 * metrics.baseline_error


def test_held_out_labels_do_not_leak_into_scores(spark):
    def compute_scores(test_label: bool) -> list[float]:
        rows = [
            (n, False, n % 5 < 1 + n % 2 * 3, "ab"[n % 2], float(n)) for n in range(40)
        ]
        rows += [
            (40, True, test_label, "unseen", None),
            (41, True, test_label, None, 1e9),
        ]
        examples = make_df(
            spark,
            "id int, is_test boolean, label boolean, kind string, size double",
            rows,
        )
        return [
            row.score
            for row in classifier.score_examples(examples, ["kind"], ["size"])
            .orderBy("id")
            .collect()
        ]

    scores = compute_scores(True)
    assert scores == pytest.approx(compute_scores(False)) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[1] > scores[0]


def test_forecast_beats_mean_baseline_and_ignores_future_postings(
    spark, larger_data_dir
):
    postings, accounts = read(spark, larger_data_dir, POSTINGS, ACCOUNTS)
    forecast, errors = volume.forecast_volume(
        postings, accounts, models.VOLUME_TRAINING
    )
    expected = query_to_pandas(
        larger_data_dir,
        f"""SELECT ledger_account, on_date, count(*) FILTER (oper_date = on_date) AS actual,
            count(*) FILTER (oper_date BETWEEN '2018-01-01' AND '2018-03-17') / 76 AS mean
        FROM (SELECT *, DATE '2018-03-18' + unnest(range(14))::INT AS on_date FROM ({POSTING_LEGS_CONVERTED}))
        GROUP BY 1, 2 HAVING mean > 0""",
    )
    merged = expected.merge(forecast.toPandas(), validate="one_to_one")
    assert len(merged) == len(expected) == forecast.count()
    assert errors == pytest.approx(
        [
            (merged.actual - merged[prediction_col]).abs().sum()
            for prediction_col in ("forecast", "mean")
        ]
    )
    assert errors.error < 0.9 * errors.baseline_error

    past_postings = postings.where(col("oper_date") <= models.VOLUME_TRAINING.last)
    past_only_forecast, _ = volume.forecast_volume(
        past_postings, accounts, models.VOLUME_TRAINING
    )
    assert to_multiset(past_only_forecast.drop("actual")) == to_multiset(
        forecast.drop("actual")
    )


def test_forecast_uses_postings_from_first_training_day(spark, bank):
    postings = make_df(spark, POSTINGS, [(jan(1), 1, 1, 5, 5)] * 1_000)
    forecast, _ = volume.forecast_volume(
        postings, bank.read(ACCOUNTS), models.VOLUME_TRAINING
    )
    assert (
        max(forecast.collect(), key=lambda row: row.forecast).on_date.weekday()
        == jan(1).weekday()
    )
    assert 50 < forecast.agg(F.max("forecast")).first()[0] < 2_000 / 11


def test_segmentation_iterates_to_convergence_when_kmeans_stops_early(
    spark, data_dir, monkeypatch
):
    original_kmeans = segments.KMeans
    monkeypatch.setattr(
        segments, "KMeans", lambda **kwargs: original_kmeans(**kwargs | {"maxIter": 0})
    )
    legs = convert_legs_to_roubles(*read(spark, data_dir, POSTINGS, ACCOUNTS, RATES))
    unconverged_inertia, converged_inertia = (
        segments.segment_accounts(legs, settled_share=threshold)[0]
        .selectExpr("sum(distance * distance)")
        .first()[0]
        for threshold in (0, 1)
    )
    assert converged_inertia < unconverged_inertia


def test_each_model_saves_evaluation_metrics(spark, data_dir):
    warehouse = create_scratch_warehouse(spark, data_dir)
    learning.score_holiday_uptake(warehouse, models.TEST_DEALS_FROM)
    learning.score_early_finish(warehouse, models.TEST_HOLIDAYS_FROM)
    forecast = learning.forecast_volume(warehouse, models.VOLUME_TRAINING)
    assignments = learning.segment_accounts(warehouse)
    assert 0 < warehouse.findings("model_quality/holiday_uptake").first().auc <= 1
    assert (
        0 < warehouse.findings("model_quality/early_finish").first().baseline_error < 1
    )
    error = forecast.selectExpr("sum(abs(actual - forecast))").first()[0]
    assert warehouse.findings(
        "model_quality/volume_forecast"
    ).first().error == pytest.approx(error)
    segment_sizes = warehouse.findings("model_quality/account_segments").select(
        "segment", "accounts"
    )
    assert to_multiset(segment_sizes) == to_multiset(
        assignments.groupBy("segment").count()
    )


@pytest.mark.parametrize("folder", ["larger_data_dir", "odd_dir"])
def test_segmentation_beats_quintile_baseline_and_assigns_nearest_centroid(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    profiles = query_to_pandas(
        data_dir,
        f"""SELECT account_rk, count(*) AS legs, count(*) FILTER (side = 'debet'), count(*) FILTER (side = 'credit'),
            sum(amount_rub) FILTER (side = 'debet'), sum(amount_rub) FILTER (side = 'credit'),
            count(DISTINCT other_account_rk)
        FROM ({POSTING_LEGS_CONVERTED}) GROUP BY 1 ORDER BY legs, account_rk""",
    )
    assignments, summary = segments.segment_accounts(
        convert_legs_to_roubles(*read(spark, data_dir, POSTINGS, ACCOUNTS, RATES))
    )
    actual = profiles.iloc[:, :2].merge(assignments.toPandas(), validate="one_to_one")
    assert len(actual) == len(profiles) == assignments.count()

    features = np.log1p(profiles.iloc[:, 2:].astype(float).fillna(0).to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[actual.segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[actual.index, actual.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    leg_count_quintiles = np.array_split(features, 5)
    assert (actual.distance**2).sum() < sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in leg_count_quintiles
    )
    assert {
        segment_id: segment.accounts for segment_id, segment in summary.items()
    } == actual.segment.value_counts().to_dict()


def test_each_injected_anomaly_type_gets_highest_score(spark):
    rng = random.Random(4)

    def make_posting(
        payer: int, payee: int | None = None, factor: int = 1, hour: int = 10
    ) -> tuple:
        received_at = datetime(2018, 1, 8, hour) + timedelta(
            days=7 * rng.randrange(8) + rng.randrange(5)
        )
        amount = factor * 10**payer * rng.randint(90, 110)
        return (
            received_at.date(),
            payee or 10 * payer + rng.randrange(2),
            payer,
            amount,
            amount,
            received_at,
        )

    # Each injected anomaly would be a normal posting for one of the other accounts.
    injected_anomalies = {
        "amount_score": make_posting(1, factor=100),
        "timing_score": make_posting(2, hour=3),
        "counterparty_score": make_posting(3, payee=10),
    }
    normal_postings = [
        make_posting(payer, hour=3 if payer == 4 else 10)
        for payer in (1, 2, 3, 4)
        for _ in range(100)
    ]
    postings = make_df(
        spark, POSTINGS, [*normal_postings, *injected_anomalies.values()]
    )
    scored = anomalies.compute_anomaly_scores(
        postings, make_df(spark, ACCOUNTS), make_df(spark, RATES)
    ).collect()
    for score_col, anomaly in injected_anomalies.items():
        assert max(scored, key=lambda row: row[score_col])[:6] == anomaly
    assert {
        row[:6] for row in sorted(scored, key=lambda row: row.anomaly_score)[-3:]
    } == set(injected_anomalies.values())


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (models.holiday_uptake_model, "score", 1),
        (models.holiday_early_finish_model, "score", 1),
        (models.posting_volume_forecast, "forecast", math.inf),
        (models.account_segments, "distance", math.inf),
        (models.posting_anomaly_scores, "anomaly_score", math.inf),
    ],
)
def test_models_handle_edge_cases_and_empty_input(
    spark, odd_dir, empty_dir, query, column, highest
):
    values = [row[column] for row in query(spark, odd_dir).collect()]
    assert values and all(
        math.isfinite(value) and 0 <= value <= highest for value in values
    )
    assert query(spark, empty_dir).isEmpty()


def test_every_posting_is_scored(spark, odd_dir):
    scored = models.posting_anomaly_scores(spark, odd_dir)
    assert to_multiset(scored.select(POSTINGS.columns)) == to_multiset(
        *read(spark, odd_dir, POSTINGS)
    )
