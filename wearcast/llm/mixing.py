"""Mixing sources to target weights.

The words of each source form one long sequence of documents, cut into blocks of a
fixed length. The mix is a number of shards. For each shard a multinomial draw says
how many blocks come from which source; a source's draws walk through a pseudorandom
permutation of its blocks, a new one each time all are used, so no block is taken
twice before every other was taken once. Blocks and draws meet in a join by index.

Every draw depends only on the sizes and the seed, so reruns agree.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a source that are put in order in one task, about.
LANE_WORDS = 4_000_000
#: Draws in one row before they are spread, and in one task, about.
RUN, TASK_DRAWS = 50_000, 500_000


@dataclass(frozen=True)
class MixPlan:
    """How much to take: ``share`` of all words, at most ``repeats`` times each source."""

    weights: Callable[[list[str | None]], list[float]]  # of the sources in code point order, a missing one last
    share: float = 1.5
    repeats: float = 2.0
    block_words: int = 128
    shards: int = 256
    seed: int = 1


def cycle_weights(*weights: float) -> Callable[[list[str | None]], list[float]]:
    """Weights that repeat over the sources in their order."""
    return lambda sources: [weights[k % len(weights)] for k in range(len(sources))]


def source_targets(sizes: list[int], weights: list[float], share: float, repeats: float) -> list[float]:
    """Split ``share`` of all words by weight; what exceeds ``repeats`` times a source goes to the others."""
    targets: dict[int, float] = {}
    rest, free = share * sum(sizes), set(range(len(sizes)))
    while free:
        total = sum(weights[k] for k in free)
        wanted = {k: rest * weights[k] / total if total else 0.0 for k in free}
        full = {k for k in free if wanted[k] > repeats * sizes[k]}
        if not full:
            targets |= wanted
            break
        targets |= {k: repeats * sizes[k] for k in full}
        free -= full
        rest -= sum(targets[k] for k in full)
    return [float(targets[k]) for k in range(len(sizes))]


def draw_shards(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) in each shard (row); the columns add up to ``quotas``.

    Each shard is a multinomial draw weighted by what is left of every quota.
    """
    rng = np.random.default_rng(seed)
    left, counts = quotas.copy(), np.zeros((shards, len(quotas)), np.int64)
    for shard in range(shards):
        open_slots = left.sum() // (shards - shard)
        while open_slots:
            drawn = np.minimum(rng.multinomial(open_slots, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            open_slots -= drawn.sum()
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key, by a Feistel cipher.

    Numbers that leave the range go through the cipher again until they are back in it.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for step in range(1, 5):
            mixed = (right + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15) ^ key[todo].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32)) & mask[todo]
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@dataclass(frozen=True)
class Mix:
    """``sizes``: doc_id, size, source_size and target of every document; ``pieces``: what the mix takes."""

    sizes: DataFrame
    pieces: DataFrame


def mix_documents(docs: DataFrame, plan: MixPlan) -> Mix:
    """Choose the pieces of ``docs(doc_id, source, text)`` that make up the mix.

    ``pieces`` has a row for each part of a document in a block of the mix: ``shard``,
    ``position`` (an order within the shard that mixes the sources), ``doc_id``,
    ``first`` (word in the document, from 0) and ``length`` in words.

    A missing source is a source of its own; a missing or empty text has no words and
    is never taken. Rows that repeat a ``doc_id`` must be equal and count once.
    """
    spark = docs.sparkSession
    counted = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))
    sizes = materialize(counted.groupBy("doc_id").agg(F.max("source").alias("source"), F.max("size").alias("size")), "mix-sizes")

    # one row per source, in code point order
    totals = sorted(sizes.groupBy("source").agg(F.sum("size")).collect(), key=lambda row: (row[0] is None, row[0] or ""))
    words = [total for _, total in totals]
    targets = source_targets(words, plan.weights([source for source, _ in totals]), plan.share, plan.repeats)
    sources = spark.createDataFrame(
        [(source, k, total, target, total // LANE_WORDS + 1) for k, ((source, total), target) in enumerate(zip(totals, targets, strict=True))],
        "source_name string, source_no int, source_size bigint, target double, lanes bigint")
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("source_name"))).drop("source", "source_name")

    # blocks are cut within lanes, so that no source has to be put in order in one task
    lane = Window.partitionBy("source_no", "lane")
    length = F.lit(plan.block_words)
    in_lanes = (placed.filter("size > 0").withColumn("lane", F.pmod(F.xxhash64("doc_id"), "lanes"))
                .withColumn("end", F.sum("size").over(lane.orderBy("doc_id"))))
    lanes = (in_lanes.groupBy("source_no", "lane").agg(F.ceil(F.sum("size") / length).alias("blocks"))
             .withColumn("first_block", F.sum("blocks").over(Window.partitionBy("source_no").orderBy("lane")) - F.col("blocks")))
    start, block_start = F.col("end") - F.col("size"), F.col("k") * length
    parts = (in_lanes.join(lanes, ["source_no", "lane"])
             .withColumn("k", F.explode(F.sequence(F.floor(start / length), F.floor((F.col("end") - 1) / length))))
             .select("source_no", (F.col("first_block") + F.col("k")).alias("block"), "doc_id",
                     F.greatest(block_start - start, F.lit(0)).alias("first"),
                     (F.least(block_start + length, "end") - F.greatest(block_start, start)).alias("length")))

    blocks = np.zeros(len(totals), np.int64)
    for k, n in lanes.groupBy("source_no").agg(F.sum("blocks")).collect():
        blocks[k] = n
    quotas = np.rint(np.array(targets) / np.maximum(words, 1) * blocks).astype(np.int64)
    return Mix(placed.select("doc_id", "size", "source_size", "target"),
               # Spark takes the draws for few, as they grow from a short table, so it is told to shuffle them
               _draws(docs, quotas, blocks, plan).join(parts.hint("merge"), ["source_no", "block"])
               .select("shard", "position", "doc_id", "first", "length"))


def _draws(docs: DataFrame, quotas: np.ndarray, blocks: np.ndarray, plan: MixPlan) -> DataFrame:
    """A row for each block of the mix: shard, position, source_no, block."""
    counts = draw_shards(quotas, plan.shards, plan.seed)
    before = counts.cumsum(0) - counts
    runs = [(int(shard), int(k), int(before[shard, k]), int(counts[shard, k]), int(blocks[k])) for shard, k in zip(*np.nonzero(counts), strict=True)]
    table = docs.sparkSession.createDataFrame(runs, "shard int, source_no int, first_draw bigint, draws bigint, blocks bigint")

    def spread(first: Column, count: Column, step: int) -> Column:
        return F.explode(F.sequence(first, first + count - 1, F.lit(step).cast("bigint")))

    end = F.col("first_draw") + F.col("draws")
    short = table.withColumn("run", spread(F.col("first_draw"), F.col("draws"), RUN)).repartition(int(counts.sum()) // TASK_DRAWS + 1, "shard", "run")
    draws = short.withColumn("draw", spread(F.col("run"), F.least(end - F.col("run"), F.lit(RUN)), 1))
    index = F.pandas_udf(lambda i, n, key: pd.Series(permuted(i.to_numpy(), n.to_numpy(), key.to_numpy())), "bigint")
    key = F.xxhash64(F.lit(plan.seed), "source_no", F.floor(F.col("draw") / F.col("blocks")))
    return draws.select("shard", F.xxhash64("shard", "source_no", "draw").alias("position"), "source_no",
                        index(F.col("draw") % F.col("blocks"), "blocks", key).alias("block"))


def word_totals(mix: Mix) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    taken = mix.pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return mix.sizes.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("bigint"))


def cut_words(text: str, firsts: list[int], lengths: list[int]) -> list[str]:
    """The stretches of ``text`` that start at word ``firsts`` and have ``lengths`` words, space between them included."""
    starts = [found.start() for found in re.finditer(WORD, text)] + [len(text)]
    starts[0] = 0
    return [text[starts[first]:starts[first + length]] for first, length in zip(firsts, lengths, strict=True)]


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """The pieces of the mix with the columns of ``docs``: ``text`` is the piece, ``n_chars`` its length.

    Rows of a shard are written together, in the order of the mix.
    """
    piece = F.struct("shard", "position", "first", "length")
    wanted = mix.pieces.groupBy(F.col("doc_id").alias("_taken_id")).agg(F.sort_array(F.collect_list(piece)).alias("_pieces"))
    cut = F.pandas_udf(lambda texts, firsts, lengths: pd.Series(list(map(cut_words, texts, firsts, lengths)), dtype=object), "array<string>")
    joined = docs.dropDuplicates(["doc_id"]).join(wanted, F.col("doc_id") == F.col("_taken_id"))
    pieces = F.arrays_zip(cut("text", "_pieces.first", "_pieces.length").alias("text"), F.col("_pieces").alias("at"))
    rows = joined.withColumn("_piece", F.explode(pieces)).withColumn("text", F.col("_piece.text"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return rows.repartition("_piece.at.shard").sortWithinPartitions("_piece.at.shard", "_piece.at.position", "doc_id").select(*docs.columns)
