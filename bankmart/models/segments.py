"""Cluster accounts into segments by debit and credit frequency, turnover and number of counterparties."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from bankmart.sources.scratch import ScratchFolder, materialize

log = logging.getLogger(__name__)

# Per-account aggregates over posting legs. Each is log1p-transformed, then standardised.
FEATURES = {
    "debit_legs": "count_if(side = 'debet')",
    "credit_legs": "count_if(side = 'credit')",
    "debit_rub": "sum(IF(side = 'debet', amount_rub, NULL))",
    "credit_rub": "sum(IF(side = 'credit', amount_rub, NULL))",
    "partners": "count(DISTINCT other_account_rk)",
}
# Convergence threshold: iterate until this fraction of accounts is assigned to the nearest centroid.
SETTLED_SHARE = 0.95


class Segment(NamedTuple):
    """A segment's account count and its centroid in standardised feature space."""

    accounts: int
    centre: dict[str, float]


def segment_accounts(
    legs: DataFrame,
    num_segments: int = 5,
    seed: int = 1,
    settled_share: float = SETTLED_SHARE,
) -> tuple[DataFrame, dict[int, Segment]]:
    """Return each account's k-means ``segment`` and ``distance`` to its centroid, plus a summary of each segment.

    ``legs`` is the output of ``convert_legs_to_roubles``.
    """
    features = [
        expr(f"log1p(greatest({agg_expr}, 0))").alias(name)
        for name, agg_expr in FEATURES.items()
    ]
    with ScratchFolder(legs.sparkSession) as scratch:
        profiles = scratch.store(
            legs.groupBy("account_rk").agg(count("*").alias("legs"), *features)
        )
        stats = profiles.select(
            [struct(avg(name), stddev_pop(name)) for name in FEATURES]
        ).first()
        scaled_features = array(
            *(
                (col(name) - mean) / stddev if stddev else lit(0.0)
                for name, (mean, stddev) in zip(FEATURES, stats)
            )
        )
        points = profiles.select("account_rk", "legs", scaled_features.alias("point"))
        if any(stddev for _, stddev in stats):
            vectors = points.withColumn("features", array_to_vector("point"))
            model = KMeans(
                k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
            ).fit(vectors)
            assignments = materialize(model.transform(vectors).drop("features"))
        else:
            assignments = materialize(points.withColumn("segment", lit(0)))

    while True:
        summaries = _summarize_segments(assignments)
        distances = _compute_centroid_distances(summaries, num_segments)
        distance = distances[col("segment")]
        min_distance = array_min(distances)
        account_count, converged_count = assignments.agg(
            count("*"), count_if(distance <= min_distance)
        ).first()
        if converged_count >= min(settled_share, 1) * account_count:
            break
        nearest = when(
            distance > min_distance,
            array_position(distances, min_distance).cast("int") - 1,
        ).otherwise(col("segment"))
        assignments = materialize(assignments.withColumn("segment", nearest))
    for segment_id, segment in summaries.items():
        log.info("segment %d: %d accounts around %s", segment_id, *segment)
    return (
        assignments.select("account_rk", "legs", "segment", distance.alias("distance")),
        summaries,
    )


def _summarize_segments(assignments: DataFrame) -> dict[int, Segment]:
    mean_exprs = (avg(get("point", axis)) for axis in range(len(FEATURES)))
    means = assignments.groupBy("segment").agg(count("*"), *mean_exprs)
    return {
        segment_id: Segment(size, dict(zip(FEATURES, centroid)))
        for segment_id, size, *centroid in sorted(means.collect())
    }


def _compute_centroid_distances(
    summaries: dict[int, Segment], num_segments: int
) -> Column:
    """Return an array of Euclidean distances from ``point`` to each centroid, with null for empty segments."""

    def distance_to(segment: Segment) -> Column:
        return sqrt(
            sum(
                (get("point", axis) - mean) ** 2
                for axis, mean in enumerate(segment.centre.values())
            )
        )

    return array(
        *(
            distance_to(summaries[n]) if n in summaries else lit(None).cast("double")
            for n in range(num_segments)
        )
    )
