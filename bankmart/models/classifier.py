"""Logistic regression that handles nulls and unseen categories in the loan tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, stddev_pop

from bankmart.sources.scratch import ScratchFolder, materialize

# Feature hashing keeps the model size fixed regardless of the number of departments or types.
HASHED_FEATURES = 1 << 14
# L2 penalty, expressed in rows: it regularizes rare categories and weakens as the training set grows.
PRIOR_WEIGHT = 4.0


class EvaluationMetrics(NamedTuple):
    """Test set metrics. A metric is None if there are too few rows to define it.

    Both errors are mean squared errors (Brier scores); the baseline always predicts the training positive rate.
    """

    auc: float | None
    error: float | None
    baseline_error: float | None


def score_examples(
    examples: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Train on rows where ``is_test`` is false and add ``score``, the predicted probability of ``label``, to all rows.

    Missing numeric values are imputed with the training mean; missing or unseen categories contribute nothing.
    """
    with ScratchFolder(examples.sparkSession) as scratch:
        examples = scratch.store(examples)
        stat_exprs = [
            agg_func(name) for name in numeric_cols for agg_func in (avg, stddev_pop)
        ]
        training = examples.filter("NOT is_test")
        train_count, positive_rate, *stats = training.agg(
            count("*"), expr("avg(int(label))"), *stat_exprs
        ).first()
        if positive_rate in (None, 0, 1):
            return materialize(
                examples.withColumn(
                    "score", lit(0.5 if positive_rate is None else positive_rate)
                )
            )

        inputs = {f"_{name}": col(name).cast("string") for name in categorical_cols}
        for name, mean, stddev in zip(numeric_cols, stats[::2], stats[1::2]):
            inputs[f"_{name}"] = (
                coalesce((col(name) - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
            )
        hasher = FeatureHasher(
            inputCols=list(inputs), outputCol="features", numFeatures=HASHED_FEATURES
        )
        featurized = hasher.transform(
            examples.withColumns({**inputs, "_label": col("label").cast("double")})
        )
        estimator = LogisticRegression(
            labelCol="_label",
            regParam=PRIOR_WEIGHT / train_count,
            standardization=False,
            tol=1e-4,
        )
        # Save and reload the model to drop its training summary and session, which cannot be serialized to executors.
        estimator.fit(featurized.filter("NOT is_test")).save(f"{scratch.path}/model")
        scored = LogisticRegressionModel.load(f"{scratch.path}/model").transform(
            featurized
        )
        return materialize(
            scored.select(
                *examples.columns, vector_to_array("probability")[1].alias("score")
            )
        )


def evaluate_scores(scored: DataFrame) -> EvaluationMetrics:
    """Evaluate the output of ``score_examples`` on its test rows."""
    predictions = scored.selectExpr("is_test", "score", "double(label) AS label")
    train_positive_rate, test_positive_rate, error = predictions.selectExpr(
        "avg(label) FILTER (WHERE NOT is_test)",
        "avg(label) FILTER (WHERE is_test)",
        "avg(pow(score - label, 2)) FILTER (WHERE is_test)",
    ).first()
    auc = baseline_error = None
    if test_positive_rate is not None and train_positive_rate is not None:
        baseline_error = (
            test_positive_rate * (1 - train_positive_rate) ** 2
            + (1 - test_positive_rate) * train_positive_rate**2
        )
    if test_positive_rate not in (None, 0, 1):
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            predictions.filter("is_test")
        )
    return EvaluationMetrics(auc, error, baseline_error)
