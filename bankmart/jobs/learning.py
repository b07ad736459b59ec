"""Model training and scoring on the stored tables. Evaluation metrics are saved under ``findings/model_quality``."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from bankmart.models import holidays, segments, volume
from bankmart.periods import Period
from bankmart.plans.postings import convert_legs_to_roubles
from bankmart.sources.warehouse import Warehouse
from bankmart.tables import ACCOUNTS, DEALS, HOLIDAYS, POSTINGS, RATES


def score_holiday_uptake(warehouse: Warehouse, test_from: date) -> DataFrame:
    """Predict each deal's probability of a payment holiday, training on deals that started before ``test_from``."""
    scores, metrics = holidays.score_uptake(
        warehouse.read(DEALS), warehouse.read(HOLIDAYS), test_from
    )
    _save_metrics(warehouse, "holiday_uptake", metrics)
    return scores


def score_early_finish(warehouse: Warehouse, test_from: date) -> DataFrame:
    """Predict each payment holiday's probability of ending early, training on those before ``test_from``."""
    scores, metrics = holidays.early_finish_scores(
        warehouse.read(HOLIDAYS), warehouse.read(DEALS), test_from
    )
    _save_metrics(warehouse, "early_finish", metrics)
    return scores


def forecast_volume(warehouse: Warehouse, period: Period) -> DataFrame:
    """Forecast each ledger account's daily posting volume for the two weeks after the training ``period``."""
    forecast, metrics = volume.forecast_volume(
        warehouse.read(POSTINGS), warehouse.read(ACCOUNTS), period
    )
    _save_metrics(warehouse, "volume_forecast", metrics)
    return forecast


def segment_accounts(warehouse: Warehouse) -> DataFrame:
    """Cluster accounts into five segments by payment behaviour."""
    assignments, segment_stats = segments.segment_accounts(
        convert_legs_to_roubles(*map(warehouse.read, (POSTINGS, ACCOUNTS, RATES)))
    )
    column_types = {"segment": pa.int32(), "accounts": pa.int64()} | dict.fromkeys(
        segments.FEATURES, pa.float64()
    )
    rows = [
        {"segment": segment_id, "accounts": size, **centroid}
        for segment_id, (size, centroid) in segment_stats.items()
    ]
    _save_quality_table(
        warehouse,
        "account_segments",
        pa.Table.from_pylist(rows, pa.schema(column_types)),
    )
    return assignments


def _save_metrics(warehouse: Warehouse, model_name: str, metrics: NamedTuple) -> None:
    _save_quality_table(
        warehouse,
        model_name,
        pa.table(
            {
                name: pa.array([value], "double")
                for name, value in metrics._asdict().items()
            }
        ),
    )


def _save_quality_table(warehouse: Warehouse, model_name: str, table: pa.Table) -> None:
    warehouse.note(
        f"model_quality/{model_name}", warehouse.spark.createDataFrame(table)
    )
