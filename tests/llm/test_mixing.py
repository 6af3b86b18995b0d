import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.llm import mixing

PLAN = mixing.MixPlan(mixing.cycle_weights(5, 2, 1), block_words=8, shards=5)
SCHEMA = "doc_id bigint, text string, source string, lang string, size string"


def documents(spark):
    rng = np.random.default_rng(3)
    rows = [(k, " \n".join(f"w{k}.{i}" for i in range(rng.integers(1, 60))), "abc"[k % 7 % 3], "en", "own") for k in range(200)]
    rows += [(500, None, "a", None, None), (501, "", "a", None, None), (502, " x  y ", None, None, None), (502, " x  y ", None, None, None),
             (503, "long " * 3000, "b", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LANE_WORDS", 500)
    monkeypatch.setattr(mixing, "RUN", 7)
    docs = documents(spark)
    rows = mixing.word_totals(mixing.mix_documents(docs, PLAN)).toPandas()
    assert len(rows) == 204 and (rows["taken"] <= 2 * rows["size"]).all()
    by_source = rows.groupby("source_size").agg(taken=("taken", "sum"), size=("size", "sum"), target=("target", "first"))
    assert (by_source["size"] == by_source.index).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.05 * by_source["target"] + 8).all()
    again = mixing.word_totals(mixing.mix_documents(docs.repartition(7), PLAN)).toPandas()
    assert rows.sort_values("doc_id").to_numpy().tolist() == again.sort_values("doc_id").to_numpy().tolist()


def test_pieces_are_cut_from_the_texts(spark):
    docs = documents(spark)
    mix = mixing.mix_documents(docs, PLAN)
    pieces = mixing.mixed_texts(docs, mix)
    assert pieces.columns == docs.columns
    counted = pieces.groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(mixing.WORD))).alias("n"))
    assert {r.doc_id: r.n for r in counted.collect()} == {r.doc_id: r.taken for r in mixing.word_totals(mix).filter("taken > 0").collect()}
    whole = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.text in whole[r.doc_id] for r in pieces.collect())


def test_empty_table(spark):
    mix = mixing.mix_documents(documents(spark).limit(0), PLAN)
    assert mixing.word_totals(mix).count() == 0


def test_targets_stop_at_twice_a_source():
    assert mixing.source_targets([100, 100, 800], [5, 2, 1], 1.5, 2.0) == [200, 200, pytest.approx(1100)]
    assert mixing.source_targets([0, 10], [1, 1], 1.5, 2.0) == [0, 15]


def test_permutation_and_draws():
    for size in (1, 2, 3, 10, 1000):
        n = np.full(size, size)
        assert sorted(mixing.permuted(np.arange(size), n, np.full(size, -5))) == list(range(size))
    quotas = np.array([7, 0, 1000, 20])
    assert (mixing.draw_shards(quotas, 9, 1).sum(0) == quotas).all()
