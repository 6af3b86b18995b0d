"""What the vector searches share: clean input, local best matches, and their merge."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of scores that are held at once in a local search.
QUERY_BLOCK = 256


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows whose vector is present and all finite."""
    out = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    return out.filter(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def longest(vectors: DataFrame) -> int:
    """Components of the longest vector; shorter ones count as padded with zeros."""
    return vectors.agg(F.max(F.size("embedding"))).first()[0] or 0


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def best_matches(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest finite scores of each row (a query), ties to the smaller id; a query never matches its own id."""
    scores[query_ids[:, None] == ids] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    query, match = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((ids[match], -scores[query, match], query))
    query, match = query[order], match[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    query, match = query[kept], match[kept]
    return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[match], "score": scores[query, match]})


def merge_matches(found: DataFrame, k: int) -> DataFrame:
    """Rank the matches that the local searches found and keep each query's ``k`` best."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
