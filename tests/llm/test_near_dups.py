import numpy as np
import pytest

from wearcast.llm import near_dups
from wearcast.llm.components import components

SCHEMA = "doc_id bigint, text string, component string"


def brute_force(rows, similarity):
    sets = {doc: {tuple(w[k:k + similarity.words]) for k in range(max(1, len(w) - similarity.words + 1))} if (w := (text or "").lower().split()) else set()
            for doc, text, _ in rows}
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if sets[a] and group[a] < group[b] and 100 * same >= similarity.percent * (len(sets[a]) + len(sets[b]) - same):
                    group[b] = group[a]
                    changed = True
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def documents(n, seed=0):
    """Originals with copies that have some words changed, and a passage that all share."""
    rng = np.random.default_rng(seed)
    shared = " ".join(f"s{k}" for k in range(12))
    rows = []
    while len(rows) < n:
        words = [f"w{x}" for x in rng.integers(0, 5000, rng.integers(20, 90))]
        for _ in range(rng.integers(1, 12)):
            copy = [w if rng.random() > 0.05 else "changed" + str(rng.integers(99)) for w in words]
            rows.append((len(rows), shared + " " + " ".join(copy), None))
    return rows


@pytest.mark.parametrize("similarity", [near_dups.Similarity(2, 80), near_dups.Similarity(5, 80)])
def test_groups_equal_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(near_dups, "LIST_CHUNK", 5)
    monkeypatch.setattr(near_dups, "GROUP_CHUNK", 3)
    rows = documents(250)
    found = near_dups.find_near_duplicates(spark.createDataFrame(rows, SCHEMA), similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, similarity)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", None), (3, " \n", None), (4, "One", None), (5, "one", None), (6, "one two", None), (7, "x y " * 50_000, None),
            (7, "x y " * 50_000, None), (8, "X Y " * 50_000, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_dups.find_near_duplicates(docs, near_dups.Similarity(2)).collect())
    assert found == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 2, 7), (7, 2, 7), (8, 2, 7)]
    kept = near_dups.keep_first_copies(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 7] and kept.columns == docs.columns
    assert near_dups.find_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 60)] + [(99, 98), (5, 5)], "a bigint, b bigint")
    assert {r.node: r.component for r in components(links).collect()} == {**{k: 10 for k in range(11, 61)}, 99: 98}
