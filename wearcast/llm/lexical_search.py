"""Ranked lexical search: the best documents for each query text.

The documents are cut into windows. For every window an inverted index of the words that
the queries have is written down once, with the counts that the weights need. Then, window
by window and query by query:

1. the short posting lists are added up term at a time, into one score per document;
2. these sums act as a single list with a known greatest score. They are merged with the
   long lists document at a time: a document is looked up in the next long list only while
   its score so far and the greatest scores of the lists ahead can still reach the best
   ones found before.

Each task keeps its best documents over all of its windows; only these are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import materialize

#: Documents whose postings lie together and are scored at once.
WINDOW = 2048
#: Posting lists with at most this share of a window's documents are short.
SHORT = 1 / 16
#: Queries that are held in memory at once; more of them take several passes.
QUERIES = 10_000

#: ASCII letters become lower case; digits and all characters beyond ASCII stay, the rest parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


@dataclass(frozen=True)
class Corpus:
    """What the weights depend on: documents with any word, all their words, and how many documents have a word."""

    documents: int
    length: int
    holders: dict[int, int]

    def weight(self, word: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holders[word] + 1)))

    def impacts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How much ``counts`` occurrences weigh in documents of ``sizes`` words."""
        norms = 25 + 75 * sizes * self.documents // self.length
        return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


INDEX = "ids array<bigint>, sizes array<bigint>, words array<int>, holders array<int>, places array<int>, counts array<int>"


def index_window(ids: list[int], texts: list[str | None], known: dict[bytes, int]) -> tuple:
    """One row of the index: documents and their sizes, then for each known word its number of holders, and all postings by word."""
    sizes, found, places, counts = [], [], [], []
    for place, text in enumerate(texts):
        all_words = words(text)
        sizes.append(len(all_words))
        here = Counter(known[word] for word in all_words if word in known)
        found += here
        counts += here.values()
        places += [place] * len(here)
    order = np.argsort(found, kind="stable")
    present, holders = np.unique(np.array(found, np.int64), return_counts=True)
    return ids, sizes, present, holders, np.array(places, np.int64)[order], np.array(counts, np.int64)[order]


def build_index(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    def run(batches):
        for batch in batches:
            rows = []
            for start in range(0, len(batch), WINDOW):
                part = batch[start:start + WINDOW]
                rows.append(index_window(part["doc_id"].tolist(), part["text"].tolist(), known))
            yield pd.DataFrame(rows, columns=["ids", "sizes", "words", "holders", "places", "counts"])

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(run, INDEX)


def corpus_of(index: DataFrame) -> Corpus:
    n, length = index.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    pairs = index.select(F.explode(F.arrays_zip("words", "holders")).alias("p")).groupBy("p.words").agg(F.sum("p.holders"))
    return Corpus(n, length or 0, dict(map(tuple, pairs.collect())))  # a row for each word of the queries at most


def window_scores(query: list[tuple[int, int]], lists: dict[int, tuple[np.ndarray, np.ndarray]], n_docs: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the window's documents that score ``least`` or more.

    ``query`` gives each word and its number of occurrences, ``lists`` the places and scores of a word's postings.
    """
    sums, long = np.zeros(n_docs, np.int64), []
    for word, times in query:
        if word in lists:
            places, scores = lists[word]
            if len(places) <= n_docs * SHORT:
                sums[places] += times * scores
            else:
                long.append((times * int(scores.max()), times, places, scores))
    ahead = sum(top for top, *_ in long)
    docs = np.flatnonzero(sums + ahead >= least)
    sums = sums[docs]
    for top, times, places, scores in sorted(long, key=lambda x: -x[0]):
        if not len(docs):
            break
        ahead -= top
        at = np.minimum(np.searchsorted(places, docs), len(places) - 1)
        sums = sums + np.where(places[at] == docs, times * scores[at], 0)
        able = sums + ahead >= least
        docs, sums = docs[able], sums[able]
    return docs, sums


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], k: int) -> DataFrame:
    known = {word: n for n, word in enumerate(dict.fromkeys(w for _, ws in queries for w in ws))}
    wanted = [list(Counter(known[w] for w in ws).items()) for _, ws in queries]
    names = [item for item, _ in queries]
    index = materialize(build_index(docs, known), "lexical-index")
    corpus = corpus_of(index)
    weights = {word: corpus.weight(word) for word in corpus.holders}

    def run(batches):
        best = defaultdict(lambda: (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        for batch in batches:
            for ids, sizes, present, holders, places, counts in batch.itertuples(index=False, name=None):
                if not len(present):
                    continue
                ends = np.cumsum(holders)
                impacts = corpus.impacts(counts.astype(np.int64), sizes[places])
                lists = {word: (places[end - n:end], weights[word] * impacts[end - n:end])
                         for word, n, end in zip(present.tolist(), holders.tolist(), ends.tolist(), strict=True)}
                for q, query in enumerate(wanted):
                    old_ids, old_scores = best[q]
                    least = max(1, int(old_scores[-1])) if len(old_ids) == k else 1
                    at, scores = window_scores(query, lists, len(ids), least)
                    if len(at):
                        best[q] = best_of(np.append(old_ids, ids[at]), np.append(old_scores, scores), k)
        for q, (ids, scores) in best.items():
            yield pd.DataFrame({"item_id": pd.array([names[q]] * len(ids), "Int64"), "item": q, "doc_id": ids, "score": scores})

    return index.mapInPandas(run, "item_id bigint, item int, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs(doc_id, text)`` that match each text of ``items(item_id, text)`` best.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for documents with a score above 0;
    equal scores rank by ``doc_id``. Words are runs of ASCII letters and digits and of any characters
    beyond ASCII; only A to Z are lower-cased. Rare words and short documents count more.

    A missing or empty text matches nothing. Equal rows of ``items`` are one item; different texts under
    one ``item_id`` are one item with the words of all. Documents without an id are left out, and rows
    that repeat a ``doc_id`` are ranked each.
    """
    items = items.select("item_id", "text").distinct()
    passes = max(1, math.ceil(items.count() / QUERIES))
    results = []
    for part in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()  # about QUERIES rows
        texts = defaultdict(list)
        for item, text in sorted(rows, key=lambda r: (r["item_id"] is None, r["item_id"] or 0, r["text"] or "")):
            texts[item] += words(text)
        results.append(_search(docs, list(texts.items()), k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
