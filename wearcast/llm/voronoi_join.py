"""Exact top-k search by inner product: a Voronoi kNN join.

Queries and data are grouped by their nearest pivot p. For a query q of group g and
a vector x of cell j at distance e from its pivot,

    q.x  lies within  p_g.p_j  +-  (R_g |p_j| + N_g e)

where R_g is the group's radius and N_g its longest query. From the smallest e of
every cell follows a score that each query of g surely reaches k times. Only vectors
that can reach it are sent to g, where all scores are computed.

Vectors are scaled to whole numbers first, so scores are exact (up to 2**53) and ties real.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearcast.llm.vectors import QUERY_BLOCK, best_matches, longest, matrix, merge_matches, usable_vectors

#: Queries and vectors that one local search holds, about, and the number of pivots at most.
GROUP_QUERIES, SLICE_ROWS, MAX_PIVOTS = 256, 20_000, 256


def whole_numbers(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Each component x becomes floor(scale * x)."""
    return vectors.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")))


@dataclass(frozen=True)
class Cells:
    """Pivots, and per cell j and query group g the least distance from which x of j goes to g."""

    pivots: np.ndarray
    least: np.ndarray | None = None

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector and the distance to it."""
        squares = (vectors ** 2).sum(1)[:, None] - 2 * vectors @ self.pivots.T + (self.pivots ** 2).sum(1)
        cell = squares.argmin(1)
        return cell, np.sqrt(((vectors - self.pivots[cell]) ** 2).sum(1))


def _placed(vectors: DataFrame, cells: Cells) -> DataFrame:
    """vec_id, cell, distance to its pivot and length of each vector."""
    width = cells.pivots.shape[1]

    def place(batches):
        for batch in batches:
            rows = matrix(batch["embedding"], width)
            cell, distance = cells.place(rows)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cell": cell, "distance": distance, "length": np.linalg.norm(rows, axis=1)})

    return vectors.mapInPandas(place, "vec_id bigint, cell int, distance double, length double")


def bound_cells(queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int) -> Cells:
    """Derive from summaries of groups and cells which vectors each query group needs."""
    n = len(pivots)
    cells = Cells(pivots)
    groups = _placed(queries, cells).groupBy("cell").agg(F.max("distance"), F.max("length")).collect()
    nearest = Window.partitionBy("cell").orderBy("distance", "vec_id")
    summary = (_placed(data, cells).groupBy("cell", "vec_id").agg(F.max("distance").alias("distance"))
               .withColumn("at", F.row_number().over(nearest)).filter(F.col("at") <= k + 1).select("cell", "distance").collect())
    radius, length = np.zeros(n), np.zeros(n)
    for cell, r, longest_query in groups:
        radius[cell], length[cell] = r, longest_query
    cell, distance = (np.array([row[c] for row in summary]).astype(t) for c, t in ((0, int), (1, float)))
    centre, spread = pivots @ pivots.T, np.outer(radius, np.linalg.norm(pivots, axis=1))  # group, cell
    sure = centre[:, cell] - spread[:, cell] - length[:, None] * distance
    # one more than k, as a query's own vector does not count
    reached = np.sort(sure, 1)[:, -(k + 1)] if len(distance) > k else np.full(n, -np.inf)
    slack = 1e-9 * (np.abs(centre) + spread + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        least = (reached[:, None] - centre - spread - slack) / length[:, None]
    return Cells(pivots, np.where(length[:, None] > 0, least, -np.inf).T)


def exact_top_k(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by ``vec_id``; with fewer than ``k``
    candidates all are returned. Vectors that are missing or hold missing or infinite
    components take no part, shorter ones count as padded with zeros, and rows that
    repeat a query's id are no candidates for it.
    """
    data = whole_numbers(usable_vectors(vectors))
    queries = data.filter(is_query)
    width, n_queries, n_data = longest(data), queries.count(), data.count()
    n_pivots = max(1, min(MAX_PIVOTS, n_queries // GROUP_QUERIES))
    chosen = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toPandas()
    cells = bound_cells(queries, data, matrix(chosen["embedding"], width), k) if len(chosen) else Cells(np.zeros((1, width)), np.zeros((1, 1)))
    # a group with many queries is cut into parts, and the data of every part into slices
    slices, parts = -(-n_data // SLICE_ROWS) or 1, -(-n_queries // (GROUP_QUERIES * n_pivots)) or 1

    def to_groups(batches):
        for batch in batches:
            cell, distance = cells.place(matrix(batch["embedding"], width))
            row, group = np.nonzero(distance[:, None] >= cells.least[cell])
            yield batch.iloc[row].assign(group=group)

    def own_group(batches):
        for batch in batches:
            yield batch.assign(group=cells.place(matrix(batch["embedding"], width))[0])

    schema = "vec_id bigint, embedding array<double>, group int"
    sent = (data.mapInPandas(to_groups, schema).withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    asked = (queries.mapInPandas(own_group, schema).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))

    def search(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        data_rows, ids = matrix(rows["embedding"], width), rows["vec_id"].to_numpy()
        for start in range(0, len(asking) if len(rows) else 0, QUERY_BLOCK):
            block = asking.iloc[start:start + QUERY_BLOCK]
            found.append(best_matches(block["vec_id"].to_numpy(), ids, matrix(block["embedding"], width) @ data_rows.T, k))
        return pd.concat(found)

    keys = ["group", "part", "slice"]
    found = asked.groupBy(keys).cogroup(sent.groupBy(keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score double")
    return merge_matches(found, k).withColumn("score", F.col("score").cast("bigint"))
