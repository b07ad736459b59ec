"""Queries that train and score models on the exported tables. Each training job saves its evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bankmart.jobs import learning
from bankmart.models import anomalies
from bankmart.periods import Period
from bankmart.queries.defaults import read, create_scratch_warehouse
from bankmart.tables import ACCOUNTS, POSTINGS, RATES

TEST_DEALS_FROM = date(2022, 7, 1)
TEST_HOLIDAYS_FROM = date(2023, 8, 11)
VOLUME_TRAINING = Period(date(2018, 1, 1), date(2018, 3, 17))


def holiday_uptake_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's probability of a payment holiday, training on deals started before July 2022."""
    return learning.score_holiday_uptake(
        create_scratch_warehouse(spark, data_dir), TEST_DEALS_FROM
    )


def holiday_early_finish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holiday's probability of ending early, training on holidays before 11 August 2023."""
    return learning.score_early_finish(
        create_scratch_warehouse(spark, data_dir), TEST_HOLIDAYS_FROM
    )


def posting_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual posting volume per ledger account for the last two weeks of March 2018."""
    return learning.forecast_volume(
        create_scratch_warehouse(spark, data_dir), VOLUME_TRAINING
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five segments by payment behaviour."""
    return learning.segment_accounts(create_scratch_warehouse(spark, data_dir))


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each posting's amount, timing and payee relative to the paying account."""
    return anomalies.compute_anomaly_scores(
        *read(spark, data_dir, POSTINGS, ACCOUNTS, RATES)
    )
