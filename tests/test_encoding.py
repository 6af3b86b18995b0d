"""Scaler statistics, machine one-hot and the design matrix on small tables."""

import math

from wearcast.plans import encoding
from wearcast.spec import FeatureSpec

SPEC = FeatureSpec(measures=("x",), lags=(), window=1)


def _table(spark, xs, machines):
    rows = [(i, float(x), m) for i, (x, m) in enumerate(zip(xs, machines))]
    df = spark.createDataFrame(rows, "reading_id bigint, x double, machine_id string")
    # calendar and rolling inputs are not under test here: constant zeros
    for c in SPEC.numeric_features():
        if c != "x":
            df = df.withColumn(c, df["x"] * 0.0)
    return df


def test_population_scaling(spark):
    df = _table(spark, [1, 2, 3], ["M1", "M1", "M1"])
    stats = {r.feature: r for r in encoding.scaler_statistics(df, SPEC).collect()}
    assert math.isclose(stats["x"].std, 0.816496580927726)
    stage = encoding.scaler_stage(encoding.scaler_statistics(df, SPEC), SPEC)
    z = [r.x for r in encoding.scaled_features(df, stage, SPEC).orderBy("reading_id").collect()]
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(z, [-1.224744871, 0.0, 1.224744871]))


def test_constant_column_divides_by_one(spark):
    train = _table(spark, [7, 7, 7], ["M1"] * 3)
    stage = encoding.scaler_stage(encoding.scaler_statistics(train, SPEC), SPEC)
    test = _table(spark, [9], ["M1"])
    assert encoding.scaled_features(test, stage, SPEC).first().x == 2.0


def test_constant_column_in_several_partitions(spark):
    train = _table(spark, [1.1] * 147, ["M1"] * 147).repartition(3)
    stats = {r.feature: r for r in encoding.scaler_statistics(train, SPEC).collect()}
    assert (stats["x"].mean, stats["x"].std, stats["x"].scale) == (1.1, 0.0, 1.0)
    stage = encoding.scaler_stage(encoding.scaler_statistics(train, SPEC), SPEC)
    positions = encoding.design_matrix_entries(train, train, stage, SPEC).select("position").distinct().collect()
    assert [r.position for r in positions] == [len(SPEC.numeric_features())]


def test_one_hot_index(spark):
    train = _table(spark, [1, 2, 3, 4], ["M2", "M10", "M1", "M2"])
    rows = _table(spark, [1, 2, 3, 4, 5], ["M2", "M10", "M1", "M2", "MX"])
    got = {r.machine_id: (r.hot_index, r.width) for r in encoding.machine_one_hot_index(rows, train, SPEC).collect()}
    assert got == {"M1": (0, 3), "M10": (1, 3), "M2": (2, 3), "MX": (None, 3)}
