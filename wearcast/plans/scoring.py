"""Scoring with point features, as the single-reading scoring service does.

A request carries one reading and no history, so the history features are
filled from the reading itself: rolling mean, min and max and every lag equal
the current value, and the rolling std is 0.0. Training uses real history;
``serving_skew`` measures what this difference costs on hold-out rows.

Scoring is a projection plus ``PipelineModel.transform``, so it runs the same way
on a batch and on a stream. A row costs far more to score than to move, so all rows are
dealt out evenly first: else the one file of a micro-batch would be scored by one task.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.calendar import calendar_columns
from wearcast.plans import training
from wearcast.sources.readings import nan_to_null
from wearcast.sources.requests import FIELDS, decode_distinct, decode_requests
from wearcast.spec import FeatureSpec

def point_features(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the 38 derived features computed from the row's own reading alone."""
    cols: dict[str, Column] = dict(calendar_columns(F.col(spec.ts)))
    for m in spec.measures:
        v = F.col(m).cast("double")
        cols[f"{m}_roll_mean"] = v
        cols[f"{m}_roll_std"] = F.lit(0.0)
        cols[f"{m}_roll_min"] = v
        cols[f"{m}_roll_max"] = v
        for k in spec.lags:
            cols[f"{m}_lag_{k}"] = v
    return rows.withColumns(cols)


def request_feature_rows(requests: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The 44 model inputs of every accepted request, in training order."""
    accepted = decode_distinct(requests).filter("accepted").select("request_id", *FIELDS)
    feats = point_features(accepted, spec)
    return training.align_features(feats, spec, ["request_id"])


def _scored_or_rejected(rows: DataFrame, model: PipelineModel, spec: FeatureSpec, id_col: str,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Score accepted rows; keep rejected ones with their errors and NULL scores.

    All rows go through the model in one pass. Rejected rows lack values that it
    needs, so they get stand-ins, and their scores are dropped again.
    """
    stand_in = {spec.ts: F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), spec.key: F.lit(""),
                **{m: F.lit(0.0) for m in spec.measures}}
    dealt = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    complete = dealt.withColumns({c: F.coalesce(F.col(c), value) for c, value in stand_in.items()})
    feats = training.align_features(point_features(complete, spec), spec, [id_col, *keep, "errors", "accepted"])
    accepted = F.col("accepted")
    return training.score(model, feats).select(
        id_col, *keep, F.when(accepted, "scored").otherwise("rejected").alias("status"), "errors",
        F.when(accepted, F.col("prediction")).alias("prediction"),
        F.when(accepted, F.col("probability_failure")).alias("probability_failure"))


def score_request_rows(requests: DataFrame, model: PipelineModel, spec: FeatureSpec,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate and score request rows (already one per request id); columns in ``keep`` go along."""
    decoded = decode_requests(requests, keep=("request_id", *keep))
    return _scored_or_rejected(decoded, model, spec, "request_id", keep)


def score_requests(requests: DataFrame, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """One result row per distinct request id: status, errors, prediction, probability."""
    return _scored_or_rejected(decode_distinct(requests), model, spec, "request_id")


def validate_readings(readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Readings as scoring inputs: NaN is missing, and every field must be present."""
    fields = (spec.ts, spec.key, *spec.measures)
    rows = readings.select(*spec.row_id, spec.ts, spec.key,
                           *[nan_to_null(F.col(m).cast("double")).alias(m) for m in spec.measures])
    errors = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in fields]))
    return rows.withColumn("errors", errors).withColumn("accepted", F.size("errors") == 0)


def score_reading_rows(readings: DataFrame, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """Score each reading alone with point features; reject rows with a missing field."""
    (id_col,) = spec.row_id
    return _scored_or_rejected(validate_readings(readings, spec), model, spec, id_col)


def write_results(results: DataFrame, path: str) -> None:
    """Write scoring results as Parquet to an output folder, replacing it."""
    results.write.mode("overwrite").parquet(path)
