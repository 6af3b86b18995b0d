"""Evaluation queries over a fixed stand-in score.

The stand-in lets every metric be checked exactly without a trained model:
on labelled readings the score is min(sensor_1 / 200, 1) (0 when sensor_1 is
missing) and the prediction is score > 0.5. The same metric functions
evaluate the trained forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators import metrics
from wearcast.sources.readings import nan_to_null
from wearcast.spec import FeatureSpec


def stand_in_scores(readings: DataFrame, spec: FeatureSpec, measure: str = "sensor_1") -> DataFrame:
    """Labelled rows with ``score`` and ``prediction`` from one measure."""
    s = F.coalesce(nan_to_null(F.col(measure).cast("double")), F.lit(0.0))
    score = F.least(s / F.lit(200.0), F.lit(1.0))
    return readings.filter(F.col(spec.label).isNotNull()).select(
        F.col(spec.label).cast("int").alias(spec.label),
        score.alias("score"),
        F.when(score > 0.5, 1).otherwise(0).alias("prediction"),
    )


def confusion_counts(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    return metrics.confusion_counts(stand_in_scores(readings, spec), spec.label)


def binary_metrics(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    return metrics.binary_metrics(stand_in_scores(readings, spec), spec.label)


def roc_auc_exact(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    return metrics.roc_auc_exact(stand_in_scores(readings, spec), spec.label, "score")


def roc_auc_binned(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    return metrics.roc_auc_binned(stand_in_scores(readings, spec), spec.label, "score")


def classification_report(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    return metrics.classification_report(stand_in_scores(readings, spec), spec.label)


# Plain SQL (DuckDB): the stand-in scored table as a view named ``scored``.
STAND_IN_SCORED_SQL = (
    "SELECT failure_event_occurred AS label, "
    "least(coalesce(CASE WHEN isnan(sensor_1) THEN NULL ELSE sensor_1 END, 0) / 200.0, 1.0) AS score, "
    "CASE WHEN least(coalesce(CASE WHEN isnan(sensor_1) THEN NULL ELSE sensor_1 END, 0) / 200.0, 1.0) > 0.5 "
    "THEN 1 ELSE 0 END AS prediction FROM sensor_readings WHERE failure_event_occurred IS NOT NULL")


def _over_stand_in(sql: str) -> str:
    return f"WITH scored AS ({STAND_IN_SCORED_SQL}) " + sql


CONFUSION_COUNTS_SQL = _over_stand_in(metrics.CONFUSION_COUNTS_SQL)
BINARY_METRICS_SQL = _over_stand_in(metrics.BINARY_METRICS_SQL.replace("WITH c AS", ", c AS", 1))
ROC_AUC_EXACT_SQL = _over_stand_in(metrics.ROC_AUC_EXACT_SQL.replace("WITH r AS", ", r AS", 1))
