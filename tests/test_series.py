"""Per-machine fills, rolling statistics and lags, chunked and unchunked."""

import contextlib
import datetime as dt
import io
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import frame_equal, readings
from wearcast.operators import series
from wearcast.plans import features as ft
from wearcast.session import materialize
from wearcast.spec import FeatureSpec


def _by_id(df, col):
    return {r["reading_id"]: r[col] for r in df.collect()}


@pytest.mark.parametrize("chunk_rows", [1_000_000, 1])
def test_fill_order(spark, chunk_rows):
    spec = FeatureSpec(chunk_rows=chunk_rows)
    nan = float("nan")
    rows = [(1, 0, "A", None, 0), (2, 1, "A", 2.0, 0), (3, 2, "A", nan, 0), (4, 3, "A", None, 0), (5, 4, "A", 8.0, 0),
            (6, 0, "B", None, 0), (7, 1, "B", None, 0), (8, 0, "C", 10.0, 0)]
    df = readings(spark, rows)
    ff = _by_id(ft.forward_fill(df, spec), "sensor_1")
    assert [ff[i] for i in range(1, 6)] == [None, 2.0, 2.0, 2.0, 8.0]
    bf = _by_id(ft.backward_fill(df, spec), "sensor_1")
    assert [bf[i] for i in range(1, 6)] == [2.0, 2.0, 8.0, 8.0, 8.0]
    gf = _by_id(ft.gap_fill(df, spec), "sensor_1")
    assert [gf[i] for i in range(1, 6)] == [2.0, 2.0, 2.0, 2.0, 8.0]
    # the mean is taken after the forward and backward fills: 26 / 6
    assert math.isclose(gf[6], 26 / 6) and math.isclose(gf[7], 26 / 6)
    assert gf[8] == 10.0
    means = {r["measure"]: r for r in ft.fallback_means(df, spec).collect()}
    assert math.isclose(means["sensor_1"]["mean_after_fill"], 26 / 6)
    assert means["sensor_1"]["n_mean_filled"] == 2
    assert means["sensor_2"]["n_mean_filled"] == 0


@pytest.mark.parametrize("chunk_rows", [1_000_000, 3, 1])
def test_rolling_and_lags(spark, chunk_rows):
    spec = FeatureSpec(chunk_rows=chunk_rows)
    rows = [(i, i * 61, "A", float(i), None if i == 10 else 0) for i in range(1, 13)]
    rows += [(100 + i, i, "Z", float(i), 0) for i in range(5)]  # five rows: contributes nothing
    df = readings(spark, rows)
    full = {r["reading_id"]: r for r in ft.derived_series(df, spec, materialize).collect()}
    r1, r2, r6, r12 = full[1], full[2], full[6], full[12]
    assert r1["sensor_1_roll_mean"] == 1.0 and r1["sensor_1_roll_std"] is None and r1["sensor_1_lag_1"] is None
    assert math.isclose(r2["sensor_1_roll_std"], 0.7071067811865476)
    assert (r6["sensor_1_roll_mean"], r6["sensor_1_roll_min"], r6["sensor_1_roll_max"]) == (3.5, 1.0, 6.0)
    assert math.isclose(r6["sensor_1_roll_std"], 1.8708286933869707)
    assert (r6["sensor_1_lag_1"], r6["sensor_1_lag_3"], r6["sensor_1_lag_5"]) == (5.0, 3.0, 1.0)
    assert (r12["sensor_1_roll_mean"], r12["sensor_1_roll_min"], r12["sensor_1_roll_max"]) == (7.5, 3.0, 12.0)
    assert math.isclose(r12["sensor_1_roll_std"], 3.0276503540974917)
    table = ft.build_feature_table(df, spec, materialize)
    kept = sorted(r["reading_id"] for r in table.collect())
    # first five rows lack history, row 10 lacks a label, machine Z vanishes
    assert kept == [6, 7, 8, 9, 11, 12]
    assert {r["reading_id"]: r for r in table.collect()}[11]["sensor_1_lag_1"] == 10.0


def test_chunked_equals_unchunked(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    whole = ft.build_feature_table(df, FeatureSpec(), materialize).toPandas()
    # every machine with more than 40 rows is cut into time slices
    cut = ft.build_feature_table(df, FeatureSpec(chunk_rows=40), materialize).toPandas()
    frame_equal(cut, whole, ["reading_id"])


def test_measure_without_any_value_stays_missing(spark):
    spec = FeatureSpec()
    rows = [(i, i, "A", None, 0) for i in range(1, 9)]
    df = readings(spark, rows)
    assert ft.build_feature_table(df, spec, materialize).count() == 0
    audit = ft.drop_audit(df, spec, materialize).first()
    assert (audit["n_in"], audit["n_dropped"], audit["n_kept"]) == (8, 8, 0)


def test_invalid_rows_are_left_out(spark):
    spec = FeatureSpec()
    df = readings(spark, [(1, 0, "A", 1.0, 0), (2, 1, None, 2.0, 0), (3, 2, " A", 3.0, 0)])
    df = df.union(spark.createDataFrame([(4, None, "A", 4.0, 1.0, 2.0, 3.0, 4.0, 0)], df.schema))
    got = ft.gap_fill(df, spec).orderBy("reading_id").select("reading_id", "machine_id").collect()
    # no machine or no timestamp: dropped; ' A' is its own machine
    assert [(r[0], r[1]) for r in got] == [(1, "A"), (3, " A")]


def test_far_off_timestamp_leaves_chunks_even(spark):
    spec = FeatureSpec(chunk_rows=100)
    rows = [(i, i, "A", float(i), 0) for i in range(1000)] + [(1000, -28_000_000, "A", 1.0, 0), (1001, 0, "B", 1.0, 0)]
    chunked, n_hot = series.assign_chunks(readings(spark, rows), spec)
    chunks = chunked.filter("machine_id = 'A'").groupBy("_chunk").agg(F.count("*").alias("n"), F.min("timestamp").alias("t")).orderBy("t").collect()
    assert n_hot == 1 and sum(c.n for c in chunks) == 1001 and max(c.n for c in chunks) <= 100
    assert [c["_chunk"] for c in chunks] == sorted(c["_chunk"] for c in chunks)


def test_a_split_series_is_stored_once_without_its_window_values(spark):
    # made-up readings: one machine in chunks of a few rows
    columns = "reading_id bigint, timestamp timestamp_ntz, machine_id string, " + ", ".join(f"{m} double" for m in FeatureSpec().measures)
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(k, at + dt.timedelta(minutes=k), "M1", *[None if k % 3 else float(k)] * 5) for k in range(40)], columns)
    stored = []

    def keep(table, name):
        stored.append((name, table.columns))
        return materialize(table, name)

    spec = FeatureSpec(chunk_rows=4)
    assert series.series_features(rows, spec, materialize_fn=keep).count() == 40
    assert [name for name, _ in stored] == ["local"] and not {"sensor_1", "_r__sensor_1_lag_1"} & set(stored[0][1])


def test_backward_fill_sorts_once_and_stores_no_rows(spark):
    # made-up readings: the next value lies several chunks ahead
    columns = "reading_id bigint, timestamp timestamp_ntz, machine_id string, " + ", ".join(f"{m} double" for m in FeatureSpec().measures)
    at = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(k, at + dt.timedelta(minutes=k), "M1", *[float(k) if k in (0, 30) else None] * 5) for k in range(40)], columns)
    filled = series.backward_fill(rows, FeatureSpec(chunk_rows=4), lambda *_: pytest.fail("stored rows"))
    assert {r.reading_id: r.sensor_1 for r in filled.collect()} == {k: 0.0 if k == 0 else 30.0 if k <= 30 else None for k in range(40)}
    assert filled._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1


def test_window_values_are_not_stored_between_steps(spark, sf0001):
    stored = []

    def store(df, name):
        stored.extend(df.columns)
        return materialize(df, name)

    readings = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    assert ft.lag_features(readings, FeatureSpec(), store).count() > 0
    assert not [c for c in stored if "_roll_" in c or "_lag_" in c]


def test_feature_table_shuffles_its_readings_once(spark):
    """The means of all rows need the ordered series too, and share its shuffle."""
    df = readings(spark, [(k, k, "A", float(k), k % 2) for k in range(12)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows shared shuffles only after a run
    try:
        shown = io.StringIO()
        with contextlib.redirect_stdout(shown):
            ft.build_feature_table(df, FeatureSpec()).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert shown.getvalue().count("- Exchange hashpartitioning") == 1
