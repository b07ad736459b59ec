"""Predict which deals take a payment holiday and which holidays the borrower ends early.

Both models use a time-based split to mirror production use: train on older rows and test on newer ones.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, datediff, lit, log1p, trim, upper

from bankmart.models.classifier import (
    EvaluationMetrics,
    evaluate_scores,
    score_examples,
)
from bankmart.operators.ordering import ascending, top_n_per_key
from bankmart.plans.loan_book import DEAL_ATTRIBUTES
from bankmart.plans.loan_mart import DEAL_VERSION_KEY, VERSION_COLUMN

log = logging.getLogger(__name__)


def _build_deal_features(deals: DataFrame) -> DataFrame:
    """Build features from each deal's earliest version, to avoid leakage from terms changed by a holiday."""
    oldest_first = ascending([VERSION_COLUMN, *DEAL_ATTRIBUTES, "effective_to_date"])
    return top_n_per_key(
        deals.filter("deal_rk IS NOT NULL"), ["deal_rk"], oldest_first, places=1
    ).selectExpr(
        "deal_rk",
        "deal_start_date",
        "department_rk",
        "upper(trim(deal_type_cd)) AS deal_type",
        "log1p(abs(deal_sum)) AS log_sum",
    )


def score_uptake(
    deals: DataFrame, holidays: DataFrame, split_date: date
) -> tuple[DataFrame, EvaluationMetrics]:
    """Predict each deal's probability of taking a holiday, training on deals started before ``split_date``."""
    positive_labels = holidays.select("deal_rk", lit(True).alias("label")).distinct()
    examples = (
        _build_deal_features(deals)
        .join(positive_labels, "deal_rk", "left")
        .withColumn("is_test", col("deal_start_date") >= split_date)
        .fillna(False, ["label", "is_test"])
    )
    scored = score_examples(examples, ["deal_type", "department_rk"], ["log_sum"])
    metrics = evaluate_scores(scored)
    log.info("holiday uptake: test AUC %s", metrics.auc)
    return scored.select("deal_rk", "is_test", "label", "score"), metrics


def early_finish_scores(
    holidays: DataFrame, deals: DataFrame, split_date: date
) -> tuple[DataFrame, EvaluationMetrics]:
    """Predict the probability that the borrower ends a holiday early, using only features known at its start."""
    examples = (
        holidays.dropna(subset=[*DEAL_VERSION_KEY, "loan_holiday_finish_flg"])
        .groupBy(*DEAL_VERSION_KEY)
        .agg(
            bool_or("loan_holiday_finish_flg").alias("label"),
            F.min(upper(trim("loan_holiday_type_cd"))).alias("holiday_type"),
            log1p(
                F.max(datediff("loan_holiday_finish_date", "loan_holiday_start_date"))
            ).alias("log_days"),
        )
        .join(_build_deal_features(deals), "deal_rk", "left")
        .withColumn("is_test", col(VERSION_COLUMN) >= split_date)
    )
    scored = score_examples(
        examples, ["holiday_type", "deal_type"], ["log_days", "log_sum"]
    )
    metrics = evaluate_scores(scored)
    log.info(
        "early finish: test error %s, baseline %s",
        metrics.error,
        metrics.baseline_error,
    )
    return scored.select(*DEAL_VERSION_KEY, "is_test", "label", "score"), metrics
