"""Training, evaluation, persistence and scoring of the failure forest.

The model is one MLlib ``PipelineModel``: the fitted scaling stage, the
machine indexer, whose value numbers stand for one-hot positions, and a random
forest weighted by balanced class weights. The feature spec is saved next to it, so
a loaded model knows exactly which 44 inputs it expects.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import forest, metrics
from wearcast.plans import encoding, splits
from wearcast.spec import FeatureSpec


class ModelUnavailable(RuntimeError):
    """The saved model is missing or cannot be read; nothing is scored."""


def check_measures_present(valid: DataFrame, spec: FeatureSpec) -> None:
    """Fail, naming it, when a measure has no value in any row."""
    counts = valid.agg(*[F.count(m).alias(m) for m in spec.filled]).first()
    empty = [m for m in spec.filled if counts[m] == 0]
    if empty:
        raise ValueError(f"measure(s) without any value: {', '.join(empty)}")


def fit_pipeline(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit scaler, encoder and the class-balanced forest on training rows only."""
    weights = splits.class_weights(train, spec.label).collect()  # at most two label values
    present = [r[spec.label] for r in weights]
    if sorted(present) != [0, 1]:
        raise ValueError(f"training rows must hold both classes, found {sorted(present)}")
    stage = encoding.scaler_stage(encoding.scaler_statistics(train, spec), spec)
    values = train.agg(*[F.count(c).alias(c) for c in spec.text_features()]).first()
    texts = [c for c in spec.text_features() if values[c]]  # a column without any value takes no position
    indexer = encoding.text_indexer(texts).fit(train)
    widths = {f"{encoding.INDEX_PREFIX}{c}": len(labels) for c, labels in zip(texts, indexer.labelsArray, strict=True)}
    class_weight = {r[spec.label]: r["weight"] for r in weights}
    model = forest.fit_forest(
        indexer.transform(stage.transform(train)), [f"{encoding.SCALED_PREFIX}{c}" for c in spec.numeric_features()], widths,
        spec.label, spec.row_id, (class_weight[0], class_weight[1]), min(1.0, spec.fit_rows / sum(r["n_rows"] for r in weights)), **spec.forest)
    return PipelineModel(stages=[stage, indexer, model])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows plus ``probability_failure`` (mean tree probability of class 1) and ``prediction``."""
    out = model.transform(rows)
    p = F.col(forest.ForestModel.CHANCE)
    return out.select(*rows.columns, p.alias("probability_failure"), F.when(p > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def text_widths(model: PipelineModel) -> dict[str, int]:
    """How many positions of the input vector each text feature takes."""
    (indexer,) = [stage for stage in model.stages if isinstance(stage, StringIndexerModel)]
    return {c: len(labels) for c, labels in zip(indexer.getInputCols(), indexer.labelsArray, strict=True)}


def feature_importance(model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """Each model input's share of the impurity decrease; all positions of a text column count as the one column."""
    shares = model.stages[-1].importance()
    names = {c: f"{encoding.INDEX_PREFIX if c in spec.text_features() else encoding.SCALED_PREFIX}{c}" for c in spec.feature_columns()}
    rows = [(c, shares.get(name, 0.0)) for c, name in names.items()]
    return SparkSession.getActiveSession().createDataFrame(rows, "feature string, importance double")


def evaluate(scored: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row: n_test, prevalence, accuracy, precision, recall, f1, roc_auc."""
    m = metrics.binary_metrics(scored, spec.label)
    auc = metrics.roc_auc_exact(scored, spec.label, "probability_failure").select(F.col("auc").alias("roc_auc"))
    prev = splits.label_prevalence(scored, spec.label).select("prevalence")
    return m.crossJoin(prev).crossJoin(auc).select(
        F.col("n_rows").alias("n_test"), "prevalence", "accuracy", "precision", "recall", "f1", "roc_auc")


# ---------------------------------------------------------------------------
# persistence
# ---------------------------------------------------------------------------
def save_model(model: PipelineModel, spec: FeatureSpec, path: str) -> None:
    """Save the fitted pipeline and its feature spec together, overwriting."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spark.createDataFrame([(spec.to_json(),)], "spec string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "spec"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, FeatureSpec]:
    """Load a saved pipeline and spec; raise :class:`ModelUnavailable` if either fails."""
    try:
        model = PipelineModel.load(os.path.join(path, "pipeline"))
        spec = FeatureSpec.from_json(spark.read.text(os.path.join(path, "spec")).first()[0])
    except Exception as exc:  # any read failure means there is no usable model
        raise ModelUnavailable(f"no usable model at {path}: {exc}") from exc
    return model, spec


def align_features(rows: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Select the model inputs in training order; a missing one is an error naming it."""
    missing = [c for c in spec.feature_columns() if c not in rows.columns]
    if missing:
        raise ValueError(f"feature column(s) missing: {', '.join(missing)}")
    return rows.select(*keep, *[c for c in spec.feature_columns() if c not in keep])
