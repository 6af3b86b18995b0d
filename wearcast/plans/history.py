"""Scoring with real history: a request gets the features that training uses.

The single-reading scoring fills rolling statistics and lags from the request itself. Here
they come from the readings that the machine sent before the request's time.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.functions.calendar import calendar_columns
from wearcast.operators.history import COUNT, EARLIER, earlier_readings
from wearcast.plans import training
from wearcast.session import materialize
from wearcast.sources.readings import valid_readings
from wearcast.sources.requests import decode_distinct
from wearcast.spec import FeatureSpec


def with_history_features(points: DataFrame, readings: DataFrame, id_col: str, spec: FeatureSpec) -> DataFrame:
    """``points`` (one reading a row, known by ``id_col``) plus all features and ``n_earlier``.

    Rolling statistics cover the row's own value and up to ``spec.window - 1`` earlier ones. A lag
    that reaches back before the first known value is the row's own value.
    """
    moments = points.filter(F.col(spec.key).isNotNull() & F.col(spec.ts).isNotNull()).select(id_col, spec.key, spec.ts)
    past = earlier_readings(valid_readings(readings, spec), moments, id_col, spec, spec.history)
    rows = points.join(past, id_col, "left")

    def known(m: str) -> Column:
        return F.coalesce(F.filter(F.transform(EARLIER, lambda r: r[m]), lambda v: v.isNotNull()), F.array().cast("array<double>"))

    def window(m: str) -> Column:
        values = F.concat(f"_past__{m}", F.array(m))
        return F.slice(values, F.greatest(F.size(values) - spec.window + 1, F.lit(1)), F.lit(spec.window))

    def deviation(values: Column, mean: Column) -> Column:
        squares = F.aggregate(values, F.lit(0.0), lambda total, v: total + (v - mean) * (v - mean))
        return F.sqrt(squares / F.greatest(F.size(values) - 1, F.lit(1)))

    rows = rows.withColumns({f"_past__{m}": known(m) for m in spec.measures})
    rows = rows.withColumns({f"_window__{m}": window(m) for m in spec.measures})
    total = {f"_mean__{m}": F.aggregate(f"_window__{m}", F.lit(0.0), lambda a, v: a + v) / F.size(f"_window__{m}") for m in spec.measures}
    rows = rows.withColumns(total)
    cols: dict[str, Column] = dict(calendar_columns(F.col(spec.ts)))
    for m in spec.measures:
        mean, values, past_values = F.col(f"_mean__{m}"), F.col(f"_window__{m}"), F.col(f"_past__{m}")
        cols |= {f"{m}_roll_mean": mean, f"{m}_roll_std": deviation(values, mean),
                 f"{m}_roll_min": F.array_min(values), f"{m}_roll_max": F.array_max(values)}
        cols |= {f"{m}_lag_{k}": F.coalesce(F.try_element_at(past_values, F.lit(-k)), F.col(m)) for k in spec.lags}
    out = rows.withColumns({COUNT: F.coalesce(COUNT, F.lit(0)).cast("bigint"), **cols})
    return out.select(*points.columns, *[c for c in spec.feature_columns() if c not in points.columns], COUNT)


def request_history_features(requests: DataFrame, readings: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The model inputs of every accepted request, with history, in training order."""
    accepted = materialize(decode_distinct(requests).filter("accepted"), "accepted")
    return training.align_features(with_history_features(accepted, readings, "request_id", spec), spec, ["request_id"])


def score_requests_with_history(requests: DataFrame, readings: DataFrame, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """One result row per distinct request: status, errors, ``n_earlier``, prediction and probability."""
    decoded = materialize(decode_distinct(requests), "decoded")
    accepted = decoded.filter("accepted")
    rows = with_history_features(accepted, readings, "request_id", spec)
    scored = training.score(model, rows).select("request_id", F.lit("scored").alias("status"), "errors", COUNT, "prediction", "probability_failure")
    rejected = decoded.filter("not accepted").select("request_id", F.lit("rejected").alias("status"), "errors")
    return scored.unionByName(rejected, allowMissingColumns=True)
