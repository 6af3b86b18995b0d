import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.llm import quality


def test_held_out_accuracy(spark, data_dir):
    def read(name):
        return spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))

    labels = read("labels").select("doc_id", "quality")
    held_out = quality.quality_scores(read("documents"), labels).join(labels, "doc_id").filter("held_out").toPandas()
    assert len(held_out) > 500
    assert (held_out.predicted == held_out.quality).mean() > 0.98


def test_trees_follow_a_rule_and_survive_small_input():
    rng = np.random.default_rng(0)
    values = rng.random((3000, 5))
    labels = ((values[:, 1] > 0.5) ^ (values[:, 3] > 0.3)).astype(float)
    model = quality.fit_trees(values[:2000], labels[:2000])
    assert ((model.predict(values[2000:]) > 0.5) == labels[2000:]).mean() > 0.95
    assert quality.fit_trees(np.zeros((0, 5)), np.zeros(0)).predict(values[:2]).tolist() == [0.5, 0.5]
    assert (quality.fit_trees(np.ones((9, 5)), np.ones(9)).predict(values[:2]) > 0.5).all()


def test_batch_walk_equals_single_walks():
    rng = np.random.default_rng(1)
    values = rng.random((300, 4))
    model = quality.fit_trees(values, (values[:, 0] > values[:, 2]).astype(float), trees=5, depth=3)
    for row, chance in zip(values[:40], model.predict(values[:40]), strict=True):
        total = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert chance == pytest.approx(1 / (1 + np.exp(-total)))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (3, "word. " * 100_000, None)],
                                 "doc_id bigint, text string, quality int")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1), (9, 0), (3, 7)], "doc_id bigint, quality int")
    for rows in (labels, labels.limit(0)):
        out = quality.quality_scores(docs, rows)
        assert out.count() == 4 and out.filter(F.col("score").between(0, 1)).count() == 4
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
    assert quality.keep_good(docs, labels).columns == docs.columns
