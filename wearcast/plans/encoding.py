"""Model input encoding: standard scaling, machine one-hot and the design matrix.

The scaler uses training means and *population* standard deviations (a
constant column is divided by 1); MLlib's StandardScaler uses the sample
deviation and does not centre, so the scaling is an SQL stage with the
fitted constants written into it. The machine one-hot numbers the training
machines in binary string order; an unseen machine encodes as all zeros.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.operators.ordering import prefix_offsets
from wearcast.session import materialize
from wearcast.spec import FeatureSpec

SCALED_PREFIX = "_z__"
INDEX_PREFIX = "_index__"


def scaler_statistics(train: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(feature, mean, std, scale) for every numeric feature, in one aggregate.

    A feature whose least and greatest value agree is constant: its mean is that value,
    its deviation exactly 0 and its scale 1. The values are grouped by feature, as Java
    never compiles the code of one aggregate with several functions for each of 43 columns.
    """
    feats = spec.numeric_features()
    values = train.select(F.posexplode(F.array(*[F.col(c).cast("double") for c in feats])).alias("_place", "_x"))
    x = F.col("_x")
    constant = F.min(x) == F.max(x)
    found = values.groupBy("_place").agg(F.when(constant, F.min(x)).otherwise(F.avg(x)).alias("mean"),
                                         F.when(constant, F.lit(0.0)).otherwise(F.stddev_pop(x)).alias("std"))
    names = train.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, feats))).alias("_place", "feature"))
    # one row per feature, also where there are no rows
    out = names.join(F.broadcast(found), "_place", "left").select("feature", "mean", "std")
    return out.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def scaler_stage(stats: DataFrame, spec: FeatureSpec) -> SQLTransformer:
    """A fitted scaling stage: ``_z__c = (c - mean) / scale`` for each numeric feature.

    The statistics table has one row per feature (43), so it is collected.
    """
    fitted = {r["feature"]: (r["mean"], r["scale"]) for r in stats.collect()}
    parts = []
    for c in spec.numeric_features():
        mean, scale = fitted[c]
        if mean is None:
            raise ValueError(f"feature {c} has no value in the training rows")
        parts.append(f"(CAST(`{c}` AS DOUBLE) - CAST('{mean!r}' AS DOUBLE)) / CAST('{scale!r}' AS DOUBLE)"
                     f" AS `{SCALED_PREFIX}{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def text_indexer(texts: list[str]) -> StringIndexer:
    """Unfitted indexer of text features: the one-hot position of each value; unseen and missing ones get the number of values."""
    return StringIndexer(inputCols=texts, outputCols=[f"{INDEX_PREFIX}{c}" for c in texts], stringOrderType="alphabetAsc", handleInvalid="keep")


def scaled_features(features: DataFrame, stage: Transformer, spec: FeatureSpec) -> DataFrame:
    """Every feature row with its 43 numeric features scaled, named as the features."""
    z = stage.transform(features)
    return z.select(*spec.row_id, *[F.col(f"{SCALED_PREFIX}{c}").alias(c) for c in spec.numeric_features()])


def training_machines(train: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Distinct training machines numbered from 0 in binary string order.

    One row per machine: the running count is taken over the distinct table, never over the rows.
    """
    distinct = train.select(spec.key).distinct().withColumn("count", F.lit(1))
    return prefix_offsets(distinct, [spec.key]).select(spec.key, F.col("_offset").cast("int").alias("hot_index"))


def machine_one_hot_index(features: DataFrame, train: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Hot position of each feature row's machine, and the width K."""
    machines = materialize(training_machines(train, spec), "machines")
    k = machines.count()
    out = features.select(*spec.row_id, spec.key).join(machines, spec.key, "left")
    return out.select(*spec.row_id, spec.key, "hot_index", F.lit(k).cast("int").alias("width"))


def design_matrix_entries(features: DataFrame, train: DataFrame, stage: Transformer,
                          spec: FeatureSpec) -> DataFrame:
    """Non-zero entries (reading, position, value) of each model input vector.

    Positions 0-42 are the scaled numerics in feature order, then 43 + hot
    index for the machine. Built from the same fitted statistics as the
    model's vector, without materialising dense vectors of width 43 + K.
    """
    feats = spec.numeric_features()
    z = stage.transform(features)
    numeric = z.select(
        *spec.row_id,
        F.posexplode(F.array(*[F.col(f"{SCALED_PREFIX}{c}") for c in feats])).alias("position", "value"),
    ).filter(F.col("value") != 0)
    hot = machine_one_hot_index(features, train, spec).filter(F.col("hot_index").isNotNull())
    one = hot.select(*spec.row_id, (F.lit(len(feats)) + F.col("hot_index")).alias("position"),
                     F.lit(1.0).alias("value"))
    return numeric.select(*spec.row_id, F.col("position").cast("int"), "value").unionByName(
        one.select(*spec.row_id, F.col("position").cast("int"), "value"))
