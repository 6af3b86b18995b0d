"""Model mechanics: fit, score, save and load, unseen machines, guards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wearcast.plans import features as ft
from wearcast.plans import jobs, scoring, splits, training
from wearcast.session import materialize, work_path
from wearcast.spec import FeatureSpec
from wearcast.streaming import scoring_stream

# a small forest keeps the unit test quick; the job itself uses 100 trees
SPEC = FeatureSpec(forest={"numTrees": 10, "maxDepth": 8, "seed": 42, "featureSubsetStrategy": "sqrt",
                           "maxBins": 32})


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    feats = materialize(ft.build_feature_table(readings, SPEC, materialize), "features")
    split = materialize(splits.with_split(feats, SPEC), "split")
    train, test = split.filter("split = 'train'"), split.filter("split = 'test'")
    model = training.fit_pipeline(train, SPEC)
    return model, train, test


def test_scores_are_probabilities(fitted):
    model, _, test = fitted
    scored = training.score(model, test)
    bad = scored.filter((F.col("probability_failure") < 0) | (F.col("probability_failure") > 1)
                        | ((F.col("probability_failure") > 0.5) != (F.col("prediction") == 1))).count()
    assert bad == 0
    auc = training.evaluate(scored, SPEC).first().roc_auc
    assert 0.5 < auc <= 1.0


def test_save_and_load_score_identically(spark, fitted):
    model, _, test = fitted
    path = work_path(spark, "test-model")
    training.save_model(model, SPEC, path)
    loaded, spec = training.load_model(spark, path)
    assert spec == SPEC
    a = training.score(model, test).select("reading_id", "probability_failure").orderBy("reading_id").collect()
    b = training.score(loaded, test).select("reading_id", "probability_failure").orderBy("reading_id").collect()
    assert a == b


def test_missing_model_is_refused(spark):
    with pytest.raises(training.ModelUnavailable):
        training.load_model(spark, work_path(spark, "no-such-model"))


def test_unseen_machine_scores(spark, fitted):
    model, train, _ = fitted
    rows = train.limit(1).withColumn("machine_id", F.lit("never-seen"))
    out = training.score(model, scoring.point_features(rows.select(
        "reading_id", "timestamp", "machine_id", *SPEC.measures), SPEC)).first()
    assert 0.0 <= out.probability_failure <= 1.0


def test_one_class_training_is_refused(fitted):
    _, train, _ = fitted
    with pytest.raises(ValueError, match="both classes"):
        training.fit_pipeline(train.filter("failure_event_occurred = 0"), SPEC)


def test_request_stream_takes_late_requests_and_drops_copies(spark, fitted, tmp_path):
    # made-up requests: one arrives 30 days late, one again after a restart, one is not valid
    model, _, _ = fitted
    path = work_path(spark, "stream-model")
    training.save_model(model, SPEC, path)
    body = ('{"timestamp": "2024-03-01T00:00:00", "machine_id": "M1", "sensor_1": 1, "sensor_2": 2, "sensor_3": 3, '
            '"pressure_setting": 4, "temperature_setting": 5}')
    day = dt.datetime(2024, 3, 31)
    rows = {k: (k, day - dt.timedelta(days=d), text) for k, d, text in ((1, 0, body), (2, 0, "[]"), (3, 30, body), (4, 0, body))}
    source, output, checkpoint = (str(tmp_path / name) for name in ("source", "output", "checkpoint"))
    for delivery in ([1, 2, 1], [3, 1, 4], [2, 3]):
        frame = spark.createDataFrame([rows[k] for k in delivery], "request_id bigint, received_at timestamp_ntz, payload string")
        frame.coalesce(1).write.mode("append").parquet(source)
        scoring_stream.start_request_stream(spark, source, frame.schema, path, output, checkpoint).awaitTermination()
    results = scoring_stream.read_results(spark, output).collect()
    assert sorted((r.request_id, r.status, r.prediction is None) for r in results) == [
        (1, "scored", False), (2, "rejected", True), (3, "scored", False), (4, "scored", False)]


def test_scoring_reads_and_decodes_requests_once(spark, fitted, sf001):
    model, _, _ = fitted
    requests = spark.read.parquet(f"{sf001}/score_requests.parquet")
    plan = scoring.score_requests(requests, model, SPEC)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Union" not in plan


def test_all_cores_score_the_rows_of_one_file(spark, fitted, sf0001):
    readings = spark.read.parquet(f"{sf0001}/sensor_readings.parquet").coalesce(1)
    scored = scoring.score_reading_rows(readings, fitted[0], SPEC)
    assert scored.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism > 1


def test_missing_and_damaged_models_are_errors(spark, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "_train", lambda *args, **kwargs: pytest.fail("trained a new model"))
    for _ in range(2):
        for job in (jobs.score_request_batch, jobs.score_requests_with_history, jobs.fleet_risk_ranking):
            with pytest.raises(training.ModelUnavailable):
                job(spark, sf0001)
        spark.range(1).write.mode("overwrite").parquet(jobs.model_path(spark, sf0001))


def test_importance_covers_every_feature(fitted):
    rows = training.feature_importance(fitted[0], SPEC).collect()
    assert [r.feature for r in rows] == SPEC.feature_columns()
    assert all(0 <= r.importance <= 1 for r in rows) and abs(sum(r.importance for r in rows) - 1) < 1e-9


def test_fleet_is_ranked_by_each_machines_last_reading(spark, fitted, sf0001, monkeypatch):
    monkeypatch.setattr(jobs, "saved_model", lambda *args: (fitted[0], SPEC))
    rows = jobs.fleet_risk_ranking(spark, sf0001).toPandas()
    valid = spark.read.parquet(f"{sf0001}/sensor_readings.parquet").dropna(subset=["machine_id", "timestamp"]).toPandas()
    last = valid.sort_values(["timestamp", "reading_id"]).groupby("machine_id").agg(n=("reading_id", "size"), last=("reading_id", "last"))
    assert dict(zip(rows["machine_id"], rows["reading_id"], strict=True)) == last[last["n"] >= 6]["last"].to_dict()
    assert (rows["probability_failure"].rank(method="min", ascending=False) == rows["risk_rank"]).all()


def test_forest_learns_from_a_bounded_share(fitted):
    _, train, _ = fitted
    model = training.fit_pipeline(train, SPEC.with_(fit_rows=500))
    trees = model.stages[-1].trees
    assert len(trees) == 10 and max(tree.numNodes for tree in trees) < max(tree.numNodes for tree in fitted[0].stages[-1].trees)
