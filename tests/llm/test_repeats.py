import numpy as np
import pytest

from wearcast.llm import repeats

SCHEMA = "doc_id bigint, text string, start string"


def brute_force(rows, least):
    """doc_id -> (bytes, removed, runs, what is left), by looking at every passage of every text."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    starts = {}
    for n, (_, text) in enumerate(texts):
        for k in range(len(text) - least + 1):
            starts.setdefault(text[k:k + least], []).append((n, k))
    gone = [np.zeros(len(text), bool) for _, text in texts]
    for places in starts.values():
        for n, k in places if len(places) > 1 else ():
            gone[n][k:k + least] = True
    return sorted((doc_id, len(text), int(cut.sum()), int((np.diff(cut.astype(int), prepend=0) == 1).sum()),
                   bytes(b for b, c in zip(text, cut, strict=True) if not c)) for (doc_id, text), cut in zip(texts, gone, strict=True))


def removed(spark, rows, least):
    out = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), least).collect()
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out)


def documents(seed, n, letters):
    """Texts pieced together from shared passages, so that repeats start, end and overlap anywhere."""
    rng = np.random.default_rng(seed)
    passages = ["".join(rng.choice(list(letters), rng.integers(5, 60))) for _ in range(12)]
    rows = []
    for k in range(n):
        text = ""
        for _ in range(rng.integers(0, 8)):
            passage = passages[rng.integers(len(passages))]
            start = rng.integers(len(passage))
            text += passage[start:start + rng.integers(60)] + "".join(rng.choice(list(letters), rng.integers(0, 4)))
        rows.append((k, text, None))
    return rows


@pytest.mark.parametrize(("least", "letters", "group"), [(12, "abcdefgh é", 20_000), (12, "abcdefgh é", 2), (9, "ab", 20_000), (9, "ab", 2), (30, "abc", 5)])
def test_removes_what_brute_force_removes(spark, monkeypatch, least, letters, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    monkeypatch.setattr(repeats, "STRIDE", 64)
    rows = documents(least + group, 120, letters)
    expected = brute_force(rows, least)
    assert removed(spark, rows, least) == expected and sum(r[2] for r in expected) > 1000


def test_odd_rows(spark):
    passage = "".join(chr(97 + k * k % 23) + str(k) for k in range(90))
    rows = [(1, None, None), (2, "", None), (3, "short", None), (4, "short", None), (5, "x" * 250_000, None), (6, "<" + passage + ">", None),
            (7, passage, None), (8, passage[:199], None), (9, "q" * 200, None), (10, "z" * 201, None), (11, passage, None), (11, passage, None)]
    assert removed(spark, rows, 200) == brute_force(rows, 200)
    nameless = repeats.removal_digests(spark.createDataFrame([(None, passage, None), (1, passage, None)], SCHEMA)).collect()
    assert {r.doc_id: r.n_removed for r in nameless} == {None: 0, 1: 0}
    assert repeats.removal_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_intervals_of_sorted_texts():
    assert sorted(repeats.prefix_intervals([1, 3, 3, 0, 2])) == [(0, 3, 1), (0, 5, 0), (1, 3, 3), (4, 5, 2)]
    assert list(repeats.prefix_intervals([])) == []
