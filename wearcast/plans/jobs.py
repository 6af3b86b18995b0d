"""Named jobs over a folder of Parquet tables.

Each public function takes ``(spark, folder)``: the folder holds
``sensor_readings``, ``sensor_exports`` and ``score_requests`` as
``<name>.parquet``. The jobs return DataFrames; jobs that train or score
also write their model or results under the session's shared work folder.

Shared intermediates (the feature table, trained models) are written once
per input table, spec and version of this library's code under the work folder
and reused by later jobs; set ``spark.wearcast.reuseTables`` to ``false`` to
rebuild them every time.
"""

from __future__ import annotations

import hashlib
import os
from functools import cache
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearcast.operators import metrics, ordering, series
from wearcast.plans import encoding, evaluation, features, history, profiles, scoring, splits, training
from wearcast.session import fresh_path, materialize, work_path
from wearcast.sources import requests as req
from wearcast.sources.csv_exports import parse_exports
from wearcast.sources.open_feed import read_open_feed
from wearcast.sources.readings import read_table, valid_readings
from wearcast.spec import CSV_SPEC, READINGS_SPEC, FeatureSpec

REUSE_CONF = "spark.wearcast.reuseTables"


# ---------------------------------------------------------------------------
# shared intermediates
# ---------------------------------------------------------------------------
@cache
def _code_version() -> str:
    """Changes with the source of the library, so that no table of other code is reused."""
    package = Path(__file__).parents[1]
    sources = sorted(p for part in ("", "functions", "operators", "plans", "sources") for p in (package / part).glob("*.py"))
    return hashlib.sha1(b"".join(p.read_bytes() for p in sources)).hexdigest()


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _source_identity(spark: SparkSession, folder: str, table: str) -> str:
    """Code version, path, size and modification time of a table: changes when code or data do."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return f"{_code_version()}|{fs.makeQualified(hpath).toString()}|{summary.getLength()}|{status.getModificationTime()}"


def _stored(spark: SparkSession, kind: str, key: str, build) -> DataFrame:
    """Read a stored intermediate, or build and store it first; without reuse each build has a path of its own."""
    digest = hashlib.sha1(key.encode()).hexdigest()[:20]
    path = work_path(spark, "tables", f"{kind}-{digest}")
    if spark.conf.get(REUSE_CONF, "true").lower() != "true":
        path = fresh_path(spark, kind)
    elif _exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings")


def feature_table(spark: SparkSession, folder: str, spec: FeatureSpec = READINGS_SPEC) -> DataFrame:
    """The stored feature table of the readings feed."""
    key = f"features|{_source_identity(spark, folder, 'sensor_readings')}|{spec.to_json()}"
    return _stored(spark, "features", key,
                   lambda: features.build_feature_table(readings(spark, folder), spec, materialize))


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Id, time, machine and label of every row of the feature table, stored without the model inputs.

    Jobs that only ask which rows there are would else write and keep forty times as many numbers.
    """
    spec = READINGS_SPEC
    key = f"feature-rows|{_source_identity(spark, folder, 'sensor_readings')}|{spec.to_json()}"
    return _stored(spark, "feature-rows", key, lambda: build_feature_table(spark, folder).select(*spec.row_id, spec.ts, spec.key, spec.label))


def csv_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every CSV export, written once as a Parquet table."""
    key = f"csv|{_source_identity(spark, folder, 'sensor_exports')}"
    return _stored(spark, "csv-readings", key,
                   lambda: parse_exports(read_table(spark, folder, "sensor_exports")))


def csv_feature_table(spark: SparkSession, folder: str, spec: FeatureSpec = CSV_SPEC) -> DataFrame:
    key = f"csv-features|{_source_identity(spark, folder, 'sensor_exports')}|{spec.to_json()}"
    return _stored(spark, "csv-features", key,
                   lambda: features.build_feature_table(csv_readings(spark, folder), spec, materialize))


def split_table(spark: SparkSession, folder: str, method: str = splits.CHRONOLOGICAL,
                spec: FeatureSpec = READINGS_SPEC, csv: bool = False) -> DataFrame:
    feats = csv_feature_table(spark, folder) if csv else feature_table(spark, folder, spec)
    return splits.with_split(feats, spec, method)


def _model_path(spark: SparkSession, folder: str, method: str, csv: bool, spec: FeatureSpec) -> str:
    table = "sensor_exports" if csv else "sensor_readings"
    key = f"model|{_source_identity(spark, folder, table)}|{method}|{spec.to_json()}"
    return work_path(spark, "models", hashlib.sha1(key.encode()).hexdigest()[:20])


def _train(split: DataFrame, spec: FeatureSpec, path: str) -> PipelineModel:
    """Fit on the training rows and save the model at ``path``."""
    model = training.fit_pipeline(split.filter(F.col("split") == "train"), spec)
    training.save_model(model, spec, path)
    return model


def _fit_and_evaluate(spark: SparkSession, split: DataFrame, spec: FeatureSpec, path: str) -> DataFrame:
    """Fit on the training rows, save the model at ``path`` and measure it on the test rows."""
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    model = _train(split, spec, path)
    scored = materialize(training.score(model, test), "scored")
    width = len(spec.numeric_features()) + sum(training.text_widths(model).values())
    counts = train.agg(F.count(F.lit(1)).cast("bigint").alias("n_train"), F.lit(width).alias("n_features"))
    return counts.crossJoin(training.evaluate(scored, spec))


def _training_split(spark: SparkSession, folder: str, method: str, csv: bool = False) -> DataFrame:
    """The split feature table; an error where a measure has no value at all."""
    spec = CSV_SPEC if csv else READINGS_SPEC
    source = csv_readings(spark, folder) if csv else readings(spark, folder)
    training.check_measures_present(valid_readings(source, spec), spec)
    return split_table(spark, folder, method, spec, csv)


def _train_and_evaluate(spark: SparkSession, folder: str, method: str, csv: bool = False) -> DataFrame:
    """Train on one split, save the model, and return the metrics row."""
    spec = CSV_SPEC if csv else READINGS_SPEC
    split = _training_split(spark, folder, method, csv)
    out = _fit_and_evaluate(spark, split, spec, _model_path(spark, folder, method, csv, spec)).drop("n_features")
    if method == splits.POSITIONAL:
        unseen = splits.unseen_machine_rows(split, spec).select("n_test_unseen")
        out = out.crossJoin(unseen)
    return out


def trained_model(spark: SparkSession, folder: str, method: str = splits.CHRONOLOGICAL):
    """The saved model for this readings table, fitted first when there is none yet.

    A model that is there but can't be read is an error; nothing is trained in its place.
    """
    path = _model_path(spark, folder, method, False, READINGS_SPEC)
    if spark.conf.get(REUSE_CONF, "true").lower() != "true" or not _exists(spark, path):
        _train(_training_split(spark, folder, method), READINGS_SPEC, path)
    return training.load_model(spark, path)


def model_path(spark: SparkSession, folder: str) -> str:
    """Path of the model that :func:`train_and_evaluate` saves for this folder."""
    return _model_path(spark, folder, splits.CHRONOLOGICAL, False, READINGS_SPEC)


def saved_model(spark: SparkSession, folder: str):
    """The model that :func:`train_and_evaluate` saved; an error if there is none or it can't be read."""
    return training.load_model(spark, model_path(spark, folder))


# ---------------------------------------------------------------------------
# features and fills
# ---------------------------------------------------------------------------
def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return features.build_feature_table(readings(spark, folder), READINGS_SPEC, materialize)


def drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    return features.drop_audit(readings(spark, folder), READINGS_SPEC, materialize)


def dropped_row_list(spark: SparkSession, folder: str) -> DataFrame:
    return features.dropped_rows(readings(spark, folder), READINGS_SPEC, materialize)


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.calendar_features(readings(spark, folder), READINGS_SPEC)


def rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.rolling_stats(readings(spark, folder), READINGS_SPEC, materialize)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.lag_features(readings(spark, folder), READINGS_SPEC, materialize)


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    return features.forward_fill(readings(spark, folder), READINGS_SPEC, materialize)


def backward_fill(spark: SparkSession, folder: str) -> DataFrame:
    return features.backward_fill(readings(spark, folder), READINGS_SPEC, materialize)


def gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return features.gap_fill(readings(spark, folder), READINGS_SPEC, materialize)


def fallback_means(spark: SparkSession, folder: str) -> DataFrame:
    return features.fallback_means(readings(spark, folder), READINGS_SPEC, materialize)


def null_profile_raw(spark: SparkSession, folder: str) -> DataFrame:
    return features.null_profile_raw(readings(spark, folder))


def null_profile_after_fill(spark: SparkSession, folder: str) -> DataFrame:
    return features.null_profile_after_fill(readings(spark, folder), READINGS_SPEC, materialize)


def measure_profile_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.measure_profile_by_label(readings(spark, folder), READINGS_SPEC)


def reporting_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.reporting_intervals(readings(spark, folder), READINGS_SPEC)


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's failure episodes, to study the time between failures."""
    return profiles.failure_episodes(readings(spark, folder), READINGS_SPEC)


def machine_time_order(spark: SparkSession, folder: str) -> DataFrame:
    spec = READINGS_SPEC
    valid = valid_readings(readings(spark, folder).select(*spec.row_id, spec.ts, spec.key), spec.with_(measures=()))
    ranked = series.machine_positions(valid, spec.with_(measures=()), materialize)
    out = ordering.global_positions(ranked, spec.key)
    return out.select(*spec.row_id, spec.key, spec.ts, "position", "machine_row")


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    # only the schema of the feature table is needed
    no_rows = spark.createDataFrame([], readings(spark, folder).schema)
    return features.column_roles(features.build_feature_table(no_rows, READINGS_SPEC), READINGS_SPEC)


# ---------------------------------------------------------------------------
# splits
# ---------------------------------------------------------------------------
def _split_rows(spark: SparkSession, folder: str, method: str = splits.CHRONOLOGICAL) -> DataFrame:
    return splits.with_split(feature_rows(spark, folder), READINGS_SPEC, method)


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split_rows(spark, folder).select("reading_id", "timestamp", "split")


def positional_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split_rows(spark, folder, splits.POSITIONAL).select("reading_id", "machine_id", "split")


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return splits.split_summary(feature_rows(spark, folder), READINGS_SPEC)


def feature_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How the measures of training and test rows differ from month to month."""
    return splits.monthly_drift(split_table(spark, folder), READINGS_SPEC)


def unseen_machine_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return splits.unseen_machine_test_rows(feature_rows(spark, folder), READINGS_SPEC)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    train = _split_rows(spark, folder).filter(F.col("split") == "train")
    return splits.class_weights(train, READINGS_SPEC.label)


def label_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    test = _split_rows(spark, folder).filter(F.col("split") == "test")
    return splits.label_prevalence(test, READINGS_SPEC.label)


# ---------------------------------------------------------------------------
# encoding
# ---------------------------------------------------------------------------
def _train_rows(feats: DataFrame) -> DataFrame:
    return splits.with_split(feats, READINGS_SPEC, splits.CHRONOLOGICAL).filter(F.col("split") == "train")


def scaler_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.scaler_statistics(_train_rows(feature_table(spark, folder)), READINGS_SPEC)


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    spec = READINGS_SPEC
    feats = feature_table(spark, folder)
    stage = encoding.scaler_stage(encoding.scaler_statistics(_train_rows(feats), spec), spec)
    return encoding.scaled_features(feats, stage, spec)


def machine_one_hot_index(spark: SparkSession, folder: str) -> DataFrame:
    feats = feature_table(spark, folder)
    return encoding.machine_one_hot_index(feats, _train_rows(feats), READINGS_SPEC)


def design_matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    spec = READINGS_SPEC
    feats = feature_table(spark, folder)
    train = _train_rows(feats)
    stage = encoding.scaler_stage(encoding.scaler_statistics(train, spec), spec)
    return encoding.design_matrix_entries(feats, train, stage, spec)


# ---------------------------------------------------------------------------
# metrics with the stand-in score
# ---------------------------------------------------------------------------
def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_counts(readings(spark, folder), READINGS_SPEC)


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.binary_metrics(readings(spark, folder), READINGS_SPEC)


def roc_auc_exact(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc_exact(readings(spark, folder), READINGS_SPEC)


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc_binned(readings(spark, folder), READINGS_SPEC)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.classification_report(readings(spark, folder), READINGS_SPEC)


# ---------------------------------------------------------------------------
# CSV exports
# ---------------------------------------------------------------------------
def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every export and write the typed readings as a table; return that table."""
    return csv_readings(spark, folder)


def feature_table_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    return features.build_feature_table(csv_readings(spark, folder), CSV_SPEC, materialize)


def train_from_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return _train_and_evaluate(spark, folder, splits.CHRONOLOGICAL, csv=True)


def open_feed_feature_table(spark: SparkSession, csv_folder: str, timestamp_format: str | None = None) -> tuple[DataFrame, FeatureSpec]:
    """The feature table of a folder of CSV files with columns of their own, in the feed's column order, and its spec."""
    feed, spec = read_open_feed(spark, csv_folder, READINGS_SPEC, timestamp_format)
    table = features.build_feature_table(feed, spec, materialize)
    own = [c for c in feed.columns if c in (*spec.filled, *spec.texts)]
    derived = table.columns[len(spec.row_id) + 2 + len(own):]
    return materialize(table.select(*spec.row_id, spec.ts, spec.key, *own, *derived), "open-features"), spec


def train_open_feed(spark: SparkSession, csv_folder: str, timestamp_format: str | None = None, model_path: str | None = None,
                    forest: dict | None = None) -> DataFrame:
    """Train and evaluate the forest on such a feed; save it with the feed's own feature list, replacing an earlier one."""
    table, spec = open_feed_feature_table(spark, csv_folder, timestamp_format)
    spec = spec.with_(forest=forest or spec.forest)
    return _fit_and_evaluate(spark, splits.with_split(table, spec), spec, model_path or work_path(spark, "models", "open-feed")).select(
        "n_train", "n_test", "n_features", "prevalence", "accuracy", "precision", "recall", "f1", "roc_auc")


# ---------------------------------------------------------------------------
# training and hold-out evaluation
# ---------------------------------------------------------------------------
def train_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    return _train_and_evaluate(spark, folder, splits.CHRONOLOGICAL)


def train_positional_split(spark: SparkSession, folder: str) -> DataFrame:
    return _train_and_evaluate(spark, folder, splits.POSITIONAL).select(
        "n_train", "n_test", "n_test_unseen", "prevalence", "accuracy", "precision", "recall", "f1", "roc_auc")


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    model, spec = trained_model(spark, folder)
    test = split_table(spark, folder).filter(F.col("split") == "test")
    scored = training.score(model, test)
    return scored.select("reading_id", "machine_id", "timestamp", spec.label, "probability_failure", "prediction")


def holdout_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    preds = materialize(holdout_predictions(spark, folder), "holdout")
    return metrics.classification_report(preds, READINGS_SPEC.label)


def split_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the trained forest on the hold-out rows at every alarm threshold."""
    preds = materialize(holdout_predictions(spark, folder), "holdout")
    return metrics.threshold_report(preds, READINGS_SPEC.label, "probability_failure")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Which features drive the trained forest."""
    return training.feature_importance(*trained_model(spark, folder))


def fleet_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every machine's failure risk at its latest reading, ranked by the saved model; equal risks share a rank."""
    model, spec = saved_model(spark, folder)
    scored = materialize(training.score(model, features.latest_rows(readings(spark, folder), spec, materialize)), "fleet")
    scored = scored.withColumn("_order", -F.col("probability_failure"))
    ranks = ordering.prefix_offsets(scored.groupBy("_order").count(), ["_order"])
    return scored.join(ranks, "_order").select(spec.key, *spec.row_id, spec.ts, "probability_failure", "prediction",
                                               (F.col("_offset") + 1).alias("risk_rank"))


def serving_skew_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out metrics with real history features versus single-reading point features."""
    model, spec = trained_model(spark, folder)
    test = split_table(spark, folder).filter(F.col("split") == "test")
    history = training.score(model, test)
    point_rows = scoring.point_features(test.select(*spec.row_id, spec.ts, spec.key, *spec.measures, spec.label),
                                        spec)
    point = training.score(model, point_rows)
    both = history.select(F.lit("history").alias("mode"), spec.label, "probability_failure", "prediction") \
        .unionByName(point.select(F.lit("point").alias("mode"), spec.label, "probability_failure", "prediction"))
    both = materialize(both, "skew")
    parts = [training.evaluate(both.filter(F.col("mode") == m), spec).select(F.lit(m).alias("mode"), "*")
             for m in ("history", "point")]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# scoring requests
# ---------------------------------------------------------------------------
def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def request_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected requests; rejected ones also go, with their errors, to a table of their own."""
    triage = materialize(req.request_triage(_requests(spark, folder)), "triage")
    rejected = triage.filter("not accepted").select("request_id", "errors")
    rejected.write.parquet(work_path(spark, "rejected-requests", os.urandom(8).hex()))
    return triage


def request_decode(spark: SparkSession, folder: str) -> DataFrame:
    return req.request_decode(_requests(spark, folder))


def request_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.request_feature_rows(_requests(spark, folder), READINGS_SPEC)


def score_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request table with the saved model and write the results to an output folder."""
    model, spec = saved_model(spark, folder)
    return _written(spark, scoring.score_requests(_requests(spark, folder), model, spec), "score_request_batch")


def _written(spark: SparkSession, results: DataFrame, name: str) -> DataFrame:
    out = work_path(spark, "results", name, os.urandom(8).hex())
    scoring.write_results(results, out)
    return spark.read.parquet(out)


def request_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model inputs of each accepted request, with the history that its machine had at that time."""
    return history.request_history_features(_requests(spark, folder), readings(spark, folder), READINGS_SPEC)


def score_requests_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request table on real history with the saved model and write the results to an output folder."""
    model, spec = saved_model(spark, folder)
    results = history.score_requests_with_history(_requests(spark, folder), readings(spark, folder), model, spec)
    return _written(spark, results, "score_requests_with_history")
