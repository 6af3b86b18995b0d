"""Quality classifier: histogram gradient-boosted trees over document statistics.

The statistics describe how a text is written (character classes, word and line
lengths, repetition), never who wrote it or in which language. Trees grow level by
level on binned values; a fitted model is a few flat arrays, and a batch of
documents walks down each tree together by indexing them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a fit uses at most; which ones depends only on their ids.
FIT_ROWS = 20_000
#: Score from which a document counts as good.
GOOD = 0.3

_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "space": b" ", "line_end": b"\n", "sentence_end": b".!?", "comma": b",;:", "exclamation": b"!", "bar": b"|",
    "symbol": b"#$%&*+/<=>@\\^_`{}~", "bracket": b"()[]", "quote": b"\"'", "not_ascii": bytes(range(128, 256)),
}
STATISTICS = (*_GROUPS, "log_bytes", "word_length", "distinct_words", "longest_word", "words_per_line",
              "distinct_lines", "distinct_bytes")
_MEMBERS = np.array([[b in group for group in _GROUPS.values()] for b in range(256)], float)


def text_statistics(text: str | None) -> np.ndarray:
    """The ``STATISTICS`` of one whole text; an empty or missing text gives zeros."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return np.zeros(len(STATISTICS))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return np.array([
        *(counts @ _MEMBERS / len(data)), np.log(len(data)), len(data) / len(words), len(set(words)) / len(words),
        np.log(max(map(len, words))), np.log(len(words) / len(lines)), len(set(lines)) / len(lines), np.count_nonzero(counts),
    ])


def _statistics_of(texts: pd.Series) -> np.ndarray:
    return np.vstack([text_statistics(text) for text in texts]) if len(texts) else np.zeros((0, len(STATISTICS)))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in flat arrays; node k has the children 2k+1 and 2k+2."""

    feature: np.ndarray  # tree, inner node
    threshold: np.ndarray  # tree, inner node: greater values go right
    leaf: np.ndarray  # tree, leaf
    base: float

    def predict(self, values: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        rows, inner = np.arange(len(values)), self.feature.shape[1]
        total = np.full(len(values), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(values), int)
            while len(node) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0
        return 1 / (1 + np.exp(-total))


def fit_trees(values: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64,
              penalty: float = 1.0, least_weight: float = 1.0) -> BoostedTrees:
    """Boost ``trees`` trees of ``depth`` levels on the logistic loss.

    With no rows the model gives 0.5 everywhere; with one label it leans to that label.
    """
    n, width = values.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if n else np.zeros(0) for column in values.T]
    codes = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, values.T, strict=True)], 1)
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    score = np.full(n, base)
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, 2 ** depth))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(n, int)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            best = np.full(nodes, 1e-6)
            for f in range(width):
                cell = (node - first) * bins + codes[:, f]
                g = np.bincount(cell, slope, nodes * bins).reshape(nodes, bins).cumsum(1)
                h = np.bincount(cell, weight, nodes * bins).reshape(nodes, bins).cumsum(1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + penalty) + (g_all - g) ** 2 / (h_all - h + penalty) - g_all ** 2 / (h_all + penalty)
                gain[(h < least_weight) | (h_all - h < least_weight)] = 0
                gain = gain[:, :len(edges[f])]
                if gain.shape[1]:
                    at = gain.argmax(1)
                    top = gain[np.arange(nodes), at]
                    better = np.flatnonzero(top > best)
                    best[better] = top[better]
                    feature[tree, first + better] = f
                    threshold[tree, first + better] = edges[f][at[better]]
            node = 2 * node + 1 + (values[np.arange(n), feature[tree, node]] > threshold[tree, node])
        g, h = (np.bincount(node - inner, x, 2 ** depth) for x in (slope, weight))
        leaf[tree] = rate * g / (h + penalty)
        score += leaf[tree, node - inner]
    return BoostedTrees(feature, threshold, leaf, base)


def fold_of(doc_id: Column) -> Column:
    """0 to 4 by a checksum of the id; fold 0 is kept for testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def fit_quality_model(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> BoostedTrees:
    """Fit on ``labels(doc_id, quality)`` outside the test fold.

    At most ``fit_rows`` labelled documents take part, chosen by a hash of their ids.
    Labels that are missing or other than 0 and 1 are left out.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("quality"))
    sample = (known.filter((fold_of(F.col("labelled_id")) != 0) & F.col("quality").isin(0.0, 1.0))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality").limit(fit_rows))
    measure = F.pandas_udf(lambda texts: pd.Series(list(_statistics_of(texts)), dtype=object), "array<double>")
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
            .select("labelled_id", "quality", measure("text").alias("statistics")).toPandas().sort_values(["labelled_id", "quality"]))
    return fit_trees(np.array(rows["statistics"].tolist(), float).reshape(-1, len(STATISTICS)), rows["quality"].to_numpy(float))


def score_quality(docs: DataFrame, model: BoostedTrees, score: str = "score") -> DataFrame:
    """Add column ``score``: the chance that a document is good, from its whole text.

    An empty or missing text gets the score of all-zero statistics.
    """
    return docs.withColumn(score, F.pandas_udf(lambda texts: pd.Series(model.predict(_statistics_of(texts))), "double")("text"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labels and score every document; ``held_out`` marks the test fold."""
    scored = score_quality(docs.select("doc_id", "text"), fit_quality_model(docs, labels))
    return scored.select("doc_id", (fold_of(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, unchanged."""
    return score_quality(docs, fit_quality_model(docs, labels), "_quality").filter(F.col("_quality") >= GOOD).drop("_quality")
