"""Splits, class weights and metrics on small hand-made tables."""

import datetime as dt
import math
from wearcast.plans import splits
from wearcast.spec import FeatureSpec

T0 = dt.datetime(2024, 1, 1)
FEAT = "reading_id bigint, timestamp timestamp_ntz, machine_id string, failure_event_occurred int"


def _two_machines(spark):
    # machines A and B report at minutes 0-4; A has the lower ids
    rows = [(m + 1, T0 + dt.timedelta(minutes=m), "A", 0) for m in range(5)]
    rows += [(m + 11, T0 + dt.timedelta(minutes=m), "B", 0) for m in range(5)]
    return spark.createDataFrame(rows, FEAT)


def _split(spark, method, fraction=0.8):
    spec = FeatureSpec(train_fraction=fraction)
    got = splits.with_split(_two_machines(spark), spec, method).collect()
    return {(r["machine_id"], r["reading_id"] % 10 - 1): r["split"] for r in got}


def test_chronological_split(spark):
    s = _split(spark, splits.CHRONOLOGICAL)
    assert sorted(k for k, v in s.items() if v == "test") == [("A", 4), ("B", 4)]
    half = _split(spark, splits.CHRONOLOGICAL, 0.5)
    assert sorted(k for k, v in half.items() if v == "train") == [("A", 0), ("A", 1), ("A", 2), ("B", 0), ("B", 1)]


def test_positional_split(spark):
    s = _split(spark, splits.POSITIONAL)
    assert sorted(k for k, v in s.items() if v == "test") == [("B", 3), ("B", 4)]


def test_empty_train_side(spark):
    one = spark.createDataFrame([(1, T0, "A", 0)], FEAT)
    assert [r["split"] for r in splits.with_split(one, FeatureSpec(), "chronological").collect()] == ["test"]


LABELS = [0, 0, 0, 0, 0, 1, 1, 1]
SCORES = [0.1, 0.2, 0.5, 0.6, 0.8, 0.5, 0.8, 0.9]


def _scored(spark, preds=None):
    preds = preds or [1 if s > 0.5 else 0 for s in SCORES]
    return spark.createDataFrame(list(zip(LABELS, SCORES, preds)), "y int, score double, prediction int")


def test_class_weights_and_prevalence(spark):
    df = spark.createDataFrame([(y,) for y in LABELS], "y int")
    w = {r.y: r.weight for r in splits.class_weights(df, "y").collect()}
    assert math.isclose(w[0], 0.8) and math.isclose(w[1], 4 / 3)
    p = splits.label_prevalence(df, "y").first()
    assert (p.n_test, p.n_positive, p.prevalence) == (8, 3, 0.375)


def test_monthly_drift(spark):
    spec = FeatureSpec(measures=("sensor_1",))
    rows = [(dt.datetime(2024, 1, 5), "train", 1.0), (dt.datetime(2024, 1, 31, 23, 59), "train", 3.0),
            (dt.datetime(2024, 1, 31, 23, 59), "test", 7.0), (dt.datetime(2025, 1, 1), "test", 4.0)]
    got = splits.monthly_drift(spark.createDataFrame(rows, "timestamp timestamp_ntz, split string, sensor_1 double"), spec)
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2024, 1, 1), "sensor_1", 2, 2.0, 1.0, 1, 7.0, 0.0),
        (dt.date(2025, 1, 1), "sensor_1", 0, None, None, 1, 4.0, 0.0)]
