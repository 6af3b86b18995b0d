"""Features of scoring requests from the readings that came before them."""

import datetime as dt
import random
import statistics

import pytest

from tests.helpers import SCHEMA, T0
from wearcast.operators.history import earlier_readings
from wearcast.plans import history
from wearcast.spec import FeatureSpec


def plain_history(readings, machine, at, measure):
    """Earlier values of one measure, gaps filled with the last known one."""
    rows = sorted((r[1], r[0], r[measure]) for r in readings if r[1] is not None and r[2] == machine and r[1] < at)
    out = []
    for _, _, value in rows:
        value = None if value is not None and value != value else value
        if value is not None or out:
            out.append(out[-1] if value is None else value)
    return len(rows), out


@pytest.mark.parametrize("chunk_rows", [500_000, 1, 20])
def test_requests_get_the_history_before_them(spark, chunk_rows):
    spec = FeatureSpec(chunk_rows=chunk_rows)
    rng = random.Random(chunk_rows)

    def value():
        return rng.choice([None, float("nan"), *[rng.uniform(0, 9) for _ in range(6)]])

    readings = [(k, T0 + dt.timedelta(minutes=rng.randrange(300)), rng.choice(["M1", "M1", "M2", "m1 ", "M3"]), value(), value(), value(), None, 4.0, 0)
                for k in range(400)]
    readings += [(1000, None, "M1", 1.0, 1.0, 1.0, 1.0, 1.0, 0), (1001, T0, None, 1.0, 1.0, 1.0, 1.0, 1.0, 0)]
    points = [(k, T0 + dt.timedelta(minutes=rng.randrange(-5, 310)), rng.choice(["M1", "M2", "m1 ", "unseen"]), *[rng.uniform(0, 9) for _ in range(5)]) for k in range(150)]
    schema = "request_id bigint, timestamp timestamp_ntz, machine_id string, " + ", ".join(f"{m} double" for m in spec.measures)
    found = history.with_history_features(spark.createDataFrame(points, schema), spark.createDataFrame(readings, SCHEMA), "request_id", spec).collect()
    assert len(found) == len(points)
    for row in found:
        point = points[row.request_id]
        for k, m in enumerate(spec.measures, 3):
            n, past = plain_history(readings, point[2], point[1], k)
            window = [*past[-9:], point[k]]
            assert row.n_earlier == n
            assert row[f"{m}_roll_mean"] == pytest.approx(statistics.fmean(window))
            assert row[f"{m}_roll_std"] == pytest.approx(statistics.stdev(window) if past else 0.0)
            assert (row[f"{m}_roll_min"], row[f"{m}_roll_max"]) == (min(window), max(window))
            assert [row[f"{m}_lag_{lag}"] for lag in spec.lags] == [past[-lag] if len(past) >= lag else point[k] for lag in spec.lags]


def test_without_readings_or_moments(spark):
    spec = FeatureSpec()
    moments = spark.createDataFrame([(1, "M1", T0)], "request_id bigint, machine_id string, timestamp timestamp_ntz")
    none = spark.createDataFrame([], SCHEMA)
    assert [tuple(r) for r in earlier_readings(none, moments, "request_id", spec, 9).collect()] == [(1, 0, [])]
    assert earlier_readings(none, moments.limit(0), "request_id", spec, 9).count() == 0
