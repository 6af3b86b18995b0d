"""The forest: full growth, one-hot splits, repeatable draws and very many text values."""

import numpy as np
from pyspark.sql import functions as F
from wearcast.plans import training
from wearcast.spec import FeatureSpec


def test_very_many_machines(spark):
    """Every row of a dense one-hot vector would have 30,000 positions."""
    spec = FeatureSpec(forest={"numTrees": 4, "maxDepth": 12, "seed": 1})
    rows = spark.range(90_000).select(F.col("id").alias("reading_id"), F.concat(F.lit("M"), F.col("id") % 30_000).alias("machine_id"),
                                      (F.xxhash64("id") % 5 == 0).cast("int").alias(spec.label), (F.col("id") % 1000).cast("double").alias("x"))
    rows = rows.select("*", *[(F.col("x") * (k + 1) % 97).alias(c) for k, c in enumerate(spec.numeric_features())])
    models = [training.fit_pipeline(part, spec) for part in (rows, rows.repartition(3))]
    assert training.text_widths(models[0]) == {"machine_id": 30_000}
    assert all((a.nodes == b.nodes).all() for a, b in zip(models[0].stages[-1].trees, models[1].stages[-1].trees, strict=True))
