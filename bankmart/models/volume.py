"""Forecast of the daily number of posting legs per ledger account, for planning the nightly runs."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, datediff, lit, when

from bankmart.functions.dates import explode_date_range
from bankmart.periods import ONE_DAY, Period
from bankmart.plans.estimates import count_daily_activity
from bankmart.sources.scratch import materialize

log = logging.getLogger(__name__)

HALF_LIFE_DAYS = 28
# Number of legs at which a ledger account's weekly seasonality has the same weight as the bank-wide prior.
SEASONALITY_PRIOR_LEGS = 500


class ForecastErrors(NamedTuple):
    """Total absolute errors. The baseline predicts each ledger account's mean daily training volume."""

    error: float | None
    baseline_error: float | None


def forecast_volume(
    postings: DataFrame,
    accounts: DataFrame,
    training_period: Period,
    horizon_days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> tuple[DataFrame, ForecastErrors]:
    """Return the daily ``forecast`` and ``actual`` volume after ``training_period``, and the forecast errors.

    The forecast is the ledger account's average weekly volume times the weekday's share of the week.
    Training days are weighted by exponential decay with a half-life of ``half_life_days``. Weekday shares
    of low-volume ledger accounts are shrunk towards the bank-wide shares.
    """
    days = training_period.days()
    if len(days) < 7:
        raise ValueError("the forecast needs at least one week of training days")
    horizon = Period(
        training_period.last + ONE_DAY, training_period.last + horizon_days * ONE_DAY
    )
    activity = count_daily_activity(
        postings.filter(Period(training_period.first, horizon.last).holds("oper_date")),
        accounts,
    )
    daily_volume = materialize(
        activity.groupBy("ledger_account", "on_date").agg(F.sum("legs").alias("legs"))
    )

    def weighted_mean(weekday: int) -> Column:
        weight = F.pow(
            0.5, datediff(lit(training_period.last), "on_date") / half_life_days
        )
        total_weight = sum(
            0.5 ** ((training_period.last - day).days / half_life_days)
            for day in days
            if day.weekday() == weekday
        )
        # Decimal sums do not depend on row order, which keeps the forecast deterministic across reruns.
        weighted_legs = (col("legs") * weight / total_weight).cast("decimal(28,14)")
        return F.sum(
            when(F.weekday("on_date") == weekday, weighted_legs).otherwise(0)
        ).cast("double")

    weekday_means = [weighted_mean(weekday) for weekday in range(7)]
    training_df = daily_volume.filter(training_period.holds("on_date"))
    bank_weekday_legs = [
        (legs or 0) + 1 for legs in training_df.agg(*weekday_means).first()
    ]
    bank_share = lit([legs / sum(bank_weekday_legs) for legs in bank_weekday_legs])[
        F.weekday("on_date")
    ]
    account_weight = col("evidence") / (col("evidence") + SEASONALITY_PRIOR_LEGS)
    forecast = account_weight * col("week")[F.weekday("on_date")] + (
        1 - account_weight
    ) * bank_share * col("per_week")
    forecast_df = (
        training_df.groupBy("ledger_account")
        .agg(
            array(*weekday_means).alias("week"),
            sum(weekday_means).alias("per_week"),
            F.sum("legs").alias("evidence"),
            (F.sum("legs") / len(days)).alias("baseline"),
        )
        .withColumn(
            "on_date", explode_date_range(lit(horizon.first), lit(horizon.last))
        )
        .join(daily_volume, ["ledger_account", "on_date"], "left")
        .withColumns({"actual": coalesce("legs", lit(0)), "forecast": forecast})
    )
    errors = ForecastErrors(
        *forecast_df.selectExpr(
            "sum(abs(actual - forecast))", "sum(abs(actual - baseline))"
        ).first()
    )
    log.info("posting volume: absolute error %s, baseline %s", *errors)
    return forecast_df.select("ledger_account", "on_date", "actual", "forecast"), errors
