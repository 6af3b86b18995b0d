import math
import re
from collections import Counter

import numpy as np
import pytest

from wearcast.llm import lexical_search as ls

DOCS, ITEMS = "doc_id bigint, text string, score string", "item_id bigint, text string, doc_id string"


def terms(text):
    folded = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs]
    n_docs, length = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    out = {}
    for item, text, _ in items:
        scores = []
        for doc_id, c in counts:
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 8 * (25 + 75 * c.total() * n_docs // length))) for w in terms(text) if c[w])
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(spark, docs, items, k=10):
    rows = ls.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), k).collect()
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}


@pytest.mark.parametrize(("short", "queries"), [(1 / 16, 10_000), (1.0, 10_000), (0.0, 7)])
def test_equals_brute_force(spark, monkeypatch, short, queries):
    monkeypatch.setattr(ls, "SHORT", short)
    monkeypatch.setattr(ls, "QUERIES", queries)
    monkeypatch.setattr(ls, "WINDOW", 50)
    rng = np.random.default_rng(3)
    vocabulary = [f"W{k}é" if k % 7 == 0 else f"w{k}" for k in range(300)]

    def text(n):
        return " ".join(vocabulary[int(300 * x ** 3)] + str(rng.choice(["", ".", "\n", "-"])) for x in rng.random(n))

    docs = [(k, text(rng.integers(0, 80)), None) for k in range(600)]
    docs += [(1000 + k, docs[k][1], None) for k in range(200)]  # copies tie
    items = [(k, text(rng.integers(1, 25)), None) for k in range(30)]
    assert found(spark, docs, items) == brute_force(docs, items, 10)


def test_odd_rows(spark):
    docs = [(1, None, None), (2, "", None), (3, "?!", None), (4, "One two", None), (5, "ONE", None), (5, "ONE", None), (6, "É é", None), (7, "x " * 300_000 + "one", None)]
    items = [(1, "one", None), (1, "one", None), (2, None, None), (3, "é", None), (4, "missing", None)]
    expected = brute_force(docs, items, 10)
    assert found(spark, docs, items) == expected and {item for item, _ in expected} == {1, 3}
    nameless = found(spark, [*docs, (None, "one", None)], [(None, "one", None), (None, "x", None)])
    assert {item for item, _ in nameless} == {None} and None not in {doc for doc, _ in nameless.values()}
    assert found(spark, docs, []) == {} == found(spark, [], items)
