"""Approximate nearest neighbours by inner product: an inverted multi-index.

The two halves of a vector are quantised apart, each with its own small codebook, so
K codewords a half make K x K cells. A query visits the cells in order of summed
distance, found with a heap over the two sorted lists of codewords, until they hold
enough vectors. Those are ranked by their true inner product.

How many vectors must be visited depends on the data: vectors in groups need a few
hundredths, vectors without any structure about half for a recall over 0.9.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.vectors import QUERY_BLOCK, best_matches, longest, matrix, merge_matches, usable_vectors

#: Vectors from which the codebooks are learned, at most; all vectors are indexed.
FIT_ROWS = 20_000
#: Vectors and queries that one local search holds, about.
SLICE_ROWS, PART_QUERIES = 20_000, 10_000


def k_means(rows: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(steps):
        nearest = ((centres ** 2).sum(1) - 2 * rows @ centres.T).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        for c in np.flatnonzero(sizes):
            centres[c] = rows[nearest == c].mean(0)
    return centres


@dataclass(frozen=True)
class Codebooks:
    """Codewords of the first and the second half of a vector."""

    first: np.ndarray
    second: np.ndarray

    def _halves(self, vectors: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        cut = self.first.shape[1]
        return (vectors[:, :cut], self.first), (vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The nearest codeword of each vector's first and second half."""
        return [((words ** 2).sum(1) - 2 * half @ words.T).argmin(1) for half, words in self._halves(vectors)]

    def distances(self, queries: np.ndarray) -> list[np.ndarray]:
        """How far each codeword is from each query's halves; by inner product, so larger products are nearer."""
        return [-half @ words.T for half, words in self._halves(queries)]


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Non-empty cells in order of ``first[i] + second[j]`` until they hold ``enough`` vectors."""
    rows, columns = first.argsort(), second.argsort()
    a, b = first[rows].tolist(), second[columns].tolist()
    heap, cells, held = [(a[0] + b[0], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        cell = int(rows[i]), int(columns[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
    return cells


def search(vectors: DataFrame, is_query, k: int = 20, codewords: int = 32, share: float = 0.55, least: int = 5_000) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other vectors.

    ``is_query`` is a condition on ``vec_id``. Each query visits cells with ``share`` of
    all different vectors, and ``least`` at least. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the inner product in double precision; equal scores rank by ``vec_id``.
    Vectors that are missing, zero or hold missing or infinite components take no part,
    shorter ones count as padded with zeros, and rows that repeat a query's id are no
    candidates for it.
    """
    data = usable_vectors(vectors).filter(F.exists("embedding", lambda x: x != 0))
    width = longest(data)
    fit = matrix(data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).toPandas()["embedding"], width)
    if not len(fit):
        return merge_matches(data.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    fit = fit[np.sort(np.unique(fit, axis=0, return_index=True)[1])]
    half = (width + 1) // 2
    books = Codebooks(k_means(fit[:, :half], codewords), k_means(fit[:, half:], codewords))

    def place(batches):
        for batch in batches:
            i, j = books.cells(matrix(batch["embedding"], width))
            yield batch.assign(i=i, j=j)

    index = data.mapInPandas(place, "vec_id bigint, embedding array<double>, i int, j int")
    rows_in, sizes = np.zeros((2, len(books.first), len(books.second)), int)
    # copies of one vector count once, so that a large group of them doesn't use up a visit
    for i, j, rows, different in index.groupBy("i", "j").agg(F.count("*"), F.count_distinct(F.xxhash64("embedding"))).collect():
        rows_in[i, j], sizes[i, j] = rows, different
    enough = max(least, int(share * sizes.sum()))
    slices = [-(-int(n) // SLICE_ROWS) or 1 for n in rows_in.sum(1)]
    queries = data.filter(is_query)
    parts = -(-queries.count() // PART_QUERIES) or 1

    def ask(batches):
        """A row for each query and first codeword, with the second codewords to visit."""
        for batch in batches:
            out = []
            distances = books.distances(matrix(batch["embedding"], width))
            for query, vector, first, second in zip(batch["vec_id"], batch["embedding"], *distances, strict=True):
                visits: dict[int, list[int]] = {}
                for i, j in visit_cells(first, second, sizes, enough):
                    visits.setdefault(i, []).append(j)
                out += [(query, vector, i, js, part) for i, js in visits.items() for part in range(slices[i])]
            yield pd.DataFrame(out, columns=["vec_id", "embedding", "i", "js", "slice"])

    asked = (queries.mapInPandas(ask, "vec_id bigint, embedding array<double>, i int, js array<int>, slice int")
             .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")))
    slices_of = F.array(*map(F.lit, slices))
    posted = (index.withColumn("slice", F.pmod(F.xxhash64("vec_id"), slices_of[F.col("i")]).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))

    def rank(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, int), "vec_id": np.zeros(0, int), "score": np.zeros(0)})]
        listed, ids, cell = matrix(rows["embedding"], width), rows["vec_id"].to_numpy(), rows["j"].to_numpy()
        lists = {j: np.flatnonzero(cell == j) for j in np.unique(cell)}
        for start in range(0, len(asking) if len(rows) else 0, QUERY_BLOCK):
            block = asking.iloc[start:start + QUERY_BLOCK]
            wanted = matrix(block["embedding"], width)
            visits = np.zeros((len(block), len(books.second)), bool)
            for row, js in zip(visits, block["js"], strict=True):
                row[js] = True
            scores = np.full((len(block), len(rows)), -np.inf)
            for j, members in lists.items():
                visitors = np.flatnonzero(visits[:, j])
                # einsum adds up every pair in the same order, so equal vectors get equal scores
                scores[np.ix_(visitors, members)] = np.einsum("qd,xd->qx", wanted[visitors], listed[members])
            found.append(best_matches(block["vec_id"].to_numpy(), ids, scores, k))
        return pd.concat(found)

    keys = ["i", "slice", "part"]
    found = asked.groupBy(keys).cogroup(posted.groupBy(keys)).applyInPandas(rank, "query_id bigint, vec_id bigint, score double")
    return merge_matches(found, k)
