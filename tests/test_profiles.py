"""Exact quantiles by counting, measure profiles and reporting intervals."""

import datetime as dt

import duckdb
import numpy as np
import pytest

from tests.helpers import frame_equal, readings
from wearcast.operators import quantiles
from wearcast.plans import profiles
from wearcast.spec import FeatureSpec


@pytest.mark.parametrize("limit", [1_000_000, 5, 1])
def test_quantiles_equal_sorting(spark, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "SORT_ROWS", limit)
    monkeypatch.setattr(quantiles, "BUCKETS", 16)
    rng = np.random.default_rng(limit)
    groups = {"normal": rng.normal(size=400), "ties": rng.integers(0, 4, 300) / 2, "far": np.append(rng.random(99), 1e12), "one": np.array([7.0]),
              "same": np.full(50, -3.0), None: np.array([1.0, 2.0, 3.0, 10.0])}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("one", None), ("one", float("nan")), ("empty", None)]
    table = spark.createDataFrame(rows, "name string, x double")
    found = {(r["name"], r.share): r.quantile for r in quantiles.exact_quantiles(table, ["name"], "x", [0.0, 0.25, 0.5, 0.9]).collect()}
    assert found == {(name, p): pytest.approx(np.quantile(values, p), abs=1e-12) for name, values in groups.items() for p in (0.0, 0.25, 0.5, 0.9)}


@pytest.mark.parametrize("limit", [1_000_000, 50])
def test_profiles_equal_sql(spark, sf0001, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "SORT_ROWS", limit)
    table = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_readings AS SELECT * FROM '{sf0001}/sensor_readings.parquet'")
    found = profiles.measure_profile_by_label(table, FeatureSpec()).toPandas()
    frame_equal(found, con.execute(profiles.MEASURE_PROFILE_SQL).df(), ["measure", "label"])
    found = profiles.reporting_intervals(table, FeatureSpec(chunk_rows=limit)).toPandas()
    frame_equal(found, con.execute(profiles.REPORTING_INTERVALS_SQL).df(), ["machine_id"])


@pytest.mark.parametrize("chunk_rows", [500_000, 40, 1])
def test_failure_episodes_equal_sql(spark, sf0001, chunk_rows):
    table = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sensor_readings AS SELECT * FROM '{sf0001}/sensor_readings.parquet'")
    found = profiles.failure_episodes(table, FeatureSpec(chunk_rows=chunk_rows)).toPandas()
    frame_equal(found, con.execute(profiles.FAILURE_EPISODES_SQL).df(), ["first_reading_id"])


@pytest.mark.parametrize("chunk_rows", [500_000, 2, 1])
def test_failure_episodes(spark, chunk_rows):
    labels = [0, 1, None, 1, 0, 1, 1, 1, 1]
    rows = [(k, k, "M1", 1.0, label) for k, label in enumerate(labels)] + [(20, 3, "M2", 1.0, 1), (21, 3, None, 1.0, 1)]
    found = profiles.failure_episodes(readings(spark, rows), FeatureSpec(chunk_rows=chunk_rows)).collect()
    at = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=k) for k in range(9)]
    assert sorted(map(tuple, found)) == [
        (1, "M1", at[1], at[3], 2, at[4], None), (5, "M1", at[5], at[8], 4, None, 120.0), (20, "M2", at[3], at[3], 1, None, None)]


@pytest.mark.parametrize("chunk_rows", [500_000, 1])
def test_intervals_between_distinct_times(spark, chunk_rows):
    rows = [(1, 0, "M1", 1.0, 0), (2, 10, "M1", 1.0, 0), (3, 10, "M1", None, None), (4, 40, "M1", 1.0, 0), (5, 7, "m1 ", 1.0, 0), (6, 7, None, 1.0, 0)]
    found = profiles.reporting_intervals(readings(spark, rows), FeatureSpec(chunk_rows=chunk_rows)).collect()
    start = dt.datetime(2024, 1, 1)
    assert sorted(map(tuple, found)) == [
        ("M1", 4, 3, start, start + dt.timedelta(minutes=40), 1200.0, 1800.0),
        ("m1 ", 1, 1, start + dt.timedelta(minutes=7), start + dt.timedelta(minutes=7), None, None)]
