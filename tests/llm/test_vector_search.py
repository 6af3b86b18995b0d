import numpy as np
import pytest
from pyspark.sql import functions as F

from wearcast.llm import multi_index, voronoi_join

SCHEMA = "vec_id bigint, embedding array<double>, score string"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "own column") for k, v in vectors], SCHEMA)


def brute_force(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-float(np.dot(vectors[q], v)), other) for other, v in vectors.items() if other != q)
        out += [(q, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:k])]
    return sorted(out)


def clustered(n, groups, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, 8)) * 3
    rows = centres[rng.integers(0, groups, n)] + rng.normal(size=(n, 8)) * 0.2
    rows[n // 2:n // 2 + n // 10] = rows[0]  # one vector many times
    return {k: row for k, row in enumerate(rows)}


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(voronoi_join, "GROUP_QUERIES", 20)
    monkeypatch.setattr(voronoi_join, "SLICE_ROWS", 300)
    vectors = clustered(1500, 12)
    found = voronoi_join.exact_top_k(table(spark, [(k, v.tolist()) for k, v in vectors.items()]), F.col("vec_id") % 5 == 0, k=7)
    whole = {k: np.floor(v * 1024) for k, v in vectors.items()}
    assert sorted(map(tuple, found.collect())) == brute_force(whole, range(0, 1500, 5), 7)


def test_groups_get_only_what_they_need():
    """With clear groups most vectors are too far from most query groups."""
    rng = np.random.default_rng(1)
    pivots = np.eye(4) * 10
    cells = voronoi_join.Cells(pivots)
    cell, distance = cells.place(np.repeat(pivots, 5, 0) + rng.normal(size=(20, 4)) * 0.1)
    assert cell.tolist() == sorted(list(range(4)) * 5) and distance.max() < 1


def test_multi_index_recall(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SLICE_ROWS", 200)
    monkeypatch.setattr(multi_index, "PART_QUERIES", 50)
    vectors = clustered(3000, 30)
    found = multi_index.search(table(spark, [(k, v.tolist()) for k, v in vectors.items()]), F.col("vec_id") % 20 == 0, k=10,
                               share=0.1, least=0).collect()
    best = brute_force(vectors, range(0, 3000, 20), 10)
    reached = {(q, rank): score for q, rank, _, score in best}
    assert len(found) == len(best)
    assert np.mean([row.score >= reached[row.query_id, row["rank"]] - 1e-9 for row in found]) > 0.9


def test_copies_of_one_vector_do_not_lower_recall(spark):
    """Vectors without any structure, a third of them equal."""
    rows = np.random.default_rng(4).normal(size=(6000, 32))
    rows[1::3] = rows[1]
    vectors = dict(enumerate(rows))
    found = multi_index.search(table(spark, [(k, v.tolist()) for k, v in vectors.items()]), F.col("vec_id") % 60 == 0, k=20, least=0)
    best = {(q, other) for q, _, other, _ in brute_force(vectors, range(0, 6000, 60), 20)}
    assert np.mean([(row.query_id, row.vec_id) in best for row in found.collect()]) > 0.9


def test_all_cells_give_the_exact_answer(spark):
    vectors = clustered(400, 5)
    found = multi_index.search(table(spark, [(k, v.tolist()) for k, v in vectors.items()]), F.col("vec_id") % 20 == 0, k=6, share=1.0)
    best = brute_force(vectors, range(0, 400, 20), 6)
    assert [(r.query_id, r["rank"]) for r in sorted(found.collect())] == [b[:2] for b in best]
    assert np.allclose([r.score for r in sorted(found.collect())], [b[3] for b in best])


def test_heap_visits_cells_by_summed_distance():
    first, second, sizes = np.array([3.0, 1.0, 2.0]), np.array([0.5, 0.0]), np.array([[1, 1], [0, 1], [1, 1]])
    assert multi_index.visit_cells(first, second, sizes, 3) == [(1, 1), (2, 1), (2, 0)]
    assert len(multi_index.visit_cells(first, second, sizes, 99)) == 5


@pytest.mark.parametrize("search", [voronoi_join.exact_top_k, multi_index.search])
def test_odd_vectors(spark, search):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]),
            (5, [float("inf"), 1.0]), (6, [2.0]), (None, [1.0, 1.0])]
    found = [(r.query_id, r["rank"], r.vec_id) for r in sorted(search(table(spark, rows), F.col("vec_id") == 0, k=9).collect())]
    assert found == [(0, 1, 6), (0, 2, 1), (0, 3, 1)]
    assert search(table(spark, rows[:1]), F.col("vec_id") == 0).count() == 0
    assert search(table(spark, rows).limit(0), F.col("vec_id") == 0).count() == 0
    assert search(table(spark, rows), F.col("vec_id") == 99).count() == 0
