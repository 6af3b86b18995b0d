"""Repeated passages of at least a given number of bytes, wherever they start.

A suffix array of all texts would have a row for each byte. A sparse one is enough:

1. Anchors are chosen by content: of all short byte runs (seeds) in ``least`` bytes the one
   with the least hash. Equal passages have equal anchors, about one in 70 bytes.
2. Seeds that occur once are dropped. Where the bytes around an anchor, as far as a passage
   may reach, occur again as a whole, all of them repeat, and one occurrence stands for all.
3. The others form, for each seed, an enhanced suffix array: the texts from the anchors on,
   sorted, with the length of the prefix that neighbours share. One scan with a stack gives
   the tree of common-prefix intervals. The members of an interval are extended to the left,
   as far as some of them agree and others differ, which gives the maximal repeats.
   Every member of a repeat is returned.

Seeds around which very many different texts stand are not gathered in one task. Their
passages of ``least`` bytes are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.session import materialize

LEAST_BYTES = 200
#: Different surroundings of one seed that are compared in one task.
GROUP = 20_000
#: Bytes of a text that are searched for anchors at once.
STRIDE = 1 << 20
_BYTE_CODES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)


def seed_size(least: int) -> int:
    return max(1, least // 3)


def _windows(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over each ``width`` values in a row."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values, size = join(values[:-step], values[step:]), size + step
    return values


def seed_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` bytes in a row."""
    def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = a * np.uint64(0x9E3779B97F4A7C15) + b
        return both ^ both >> np.uint64(29)

    return _windows(_BYTE_CODES[data], size, mix)


def anchors(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds that have the least hash in any ``least`` bytes around them."""
    size = seed_size(least)
    width = least - size + 1
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(text) - least + 1, STRIDE):
        seeds = seed_hashes(data[start:start + STRIDE + least - 1], size)
        edge = np.zeros(width - 1, np.uint64)
        highest = _windows(np.concatenate([edge, _windows(seeds, width, np.minimum), edge]), width, np.maximum)
        at = np.flatnonzero(seeds == highest)
        places.append(at + start)
        hashes.append(seeds[at])
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first].view(np.int64)


def around(text: bytes, at: int, least: int) -> tuple[bytes, bytes]:
    """What stands before a seed, last byte first, and after it, as far as a passage with it may reach."""
    size = seed_size(least)
    return text[max(0, at + size - least):at][::-1], text[at + size:at + least]


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def prefix_intervals(shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, last, length) of each group of sorted texts that share a longer prefix than any larger group.

    ``shared`` gives the length of the common prefix of each two neighbours.
    """
    stack: list[tuple[int, int]] = []
    for k, length in enumerate([*shared, -1]):
        first = k
        while stack and stack[-1][1] > length:
            first, inner = stack.pop()
            yield first, k, inner
        if length >= 0 and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def maximal_repeats(befores: list[bytes], afters: list[bytes], least: int) -> Iterator[tuple[list[int], int, int]]:
    """(members, bytes before, bytes after) of the passages that repeat around one seed.

    ``afters`` are sorted. The two lengths and the seed come to ``least`` or more.
    """
    rank = {before: k for k, before in enumerate(sorted(set(befores)))}
    ranks = [rank[before] for before in befores]
    for first, last, after in prefix_intervals([common_prefix(a, b) for a, b in pairwise(afters)]):
        needed = least - seed_size(least) - after
        members = sorted(range(first, last + 1), key=ranks.__getitem__)
        shared = [common_prefix(befores[a], befores[b]) for a, b in pairwise(members)]
        for start, end, before in prefix_intervals(shared):
            if before >= needed:
                yield members[start:end + 1], before, after


def _find_anchors(docs: DataFrame, least: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, ids, places, seeds, wholes = batch[start:start + 1000], [], [], [], []
                for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                    text = text.encode()
                    at, hashes = anchors(text, least)
                    ids.append(np.full(len(at), doc_id, np.int64))
                    places.append(at)
                    seeds.append(hashes)
                    reach = least - seed_size(least)
                    wholes += [xxhash.xxh3_64_intdigest(b"%d:" % min(k, reach) + text[max(0, k - reach):k + least]) for k in at.tolist()]
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "at": np.concatenate(places), "seed": np.concatenate(seeds),
                                    "whole": np.array(wholes, np.uint64).view(np.int64)})

    texts = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= least))
    return texts.mapInPandas(run, "doc_id bigint, at bigint, seed bigint, whole bigint")


def _surroundings(docs: DataFrame, places: DataFrame, least: int) -> DataFrame:
    """What stands before and after the seeds at ``places(doc_id, at, seed, copies)``."""
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch[start:start + 1000]
                pieces = [around(text, at, least) for text, found in zip(map(str.encode, part["text"]), part["at"], strict=True)
                          for at in found.tolist()]
                yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), part["at"].map(len)),
                                    **{name: np.concatenate(part[name].tolist()) for name in ("at", "seed", "copies")},
                                    "before": [before for before, _ in pieces], "after": [after for _, after in pieces]})

    found = places.groupBy("doc_id").agg(F.collect_list(F.struct("at", "seed", "copies")).alias("found"))
    joined = docs.select("doc_id", "text").join(found, "doc_id").select("doc_id", "text", "found.at", "found.seed", "found.copies")
    return joined.mapInPandas(run, "doc_id bigint, at bigint, seed bigint, copies bigint, before binary, after binary")


SPANS = "doc_id bigint, start bigint, end bigint"


def _scan_groups(rows: DataFrame, least: int) -> DataFrame:
    """Spans of the maximal repeats around each seed; the rows of a seed come together, sorted by ``after``."""
    size = seed_size(least)

    def spans(seeds, ids, places, copies, befores, afters) -> Iterator[tuple[int, int, int]]:
        reached = [-1 if n == 1 else least for n in copies]  # all around a copied seed repeats anyway
        for members, before, after in maximal_repeats(befores, afters, least):
            for k in members:
                if before > reached[k]:
                    reached[k] = before
                    yield ids[k], places[k] - before, places[k] + size + after

    def run(batches):
        waiting = [[] for _ in range(6)]  # the rows of the last seed, which may go on in the next batch
        for batch in batches:
            columns = [old + batch[name].tolist() for old, name in zip(waiting, ("seed", "doc_id", "at", "copies", "before", "after"), strict=True)]
            borders = [0, *(np.flatnonzero(np.diff(columns[0])) + 1).tolist()]
            found = [span for start, end in pairwise(borders) for span in spans(*(column[start:end] for column in columns))]
            waiting = [column[borders[-1]:] for column in columns]
            yield pd.DataFrame(found, columns=["doc_id", "start", "end"], dtype="int64")
        yield pd.DataFrame(spans(*waiting), columns=["doc_id", "start", "end"], dtype="int64")

    return rows.repartition("seed").sortWithinPartitions("seed", "after").mapInPandas(run, SPANS)


def _count_passages(rows: DataFrame, least: int) -> DataFrame:
    """Spans of the passages of ``least`` bytes around seeds that occur more than once."""
    length = least - seed_size(least)  # the seed itself is the same for all and left out

    def run(batches):
        for batch in batches:
            for part in range(0, len(batch), 1000):
                found = []
                for seed, doc_id, at, before, after in batch[part:part + 1000].itertuples(index=False, name=None):
                    text, n = before[::-1] + after, len(before)
                    found += [(seed, xxhash.xxh3_128_digest(b"%d:" % (n - k) + text[k:k + length]), doc_id, at - n + k) for k in range(len(text) - length + 1)]
                yield pd.DataFrame(found, columns=["seed", "passage", "doc_id", "start"])

    passages = materialize(rows.select("seed", "doc_id", "at", "before", "after").mapInPandas(
        run, "seed bigint, passage binary, doc_id bigint, start bigint"), "passages")
    repeated = passages.groupBy("seed", "passage").count().filter("count > 1").select("seed", "passage")
    return passages.join(repeated, ["seed", "passage"]).select("doc_id", "start", (F.col("start") + least).alias("end"))


def repeated_spans(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` in bytes of passages that also start anywhere else in ``docs``.

    Spans may overlap. Together they cover every byte that belongs to a repeated passage of
    ``least`` bytes or more, and no other.
    """
    found = materialize(_find_anchors(docs, least), "anchors")
    repeated = found.groupBy("seed").count().filter("count > 1").select("seed")
    found = materialize(found.join(repeated, "seed", "left_semi"), "repeated-anchors")
    classes = materialize(found.groupBy("seed", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "at")).alias("first")), "classes")
    reach = least - seed_size(least)
    copied = found.join(classes.filter("copies > 1").select("seed", "whole"), ["seed", "whole"])
    spans = copied.select("doc_id", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + least).alias("end"))

    varied = classes.groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1")
    places = classes.join(varied, "seed").select("first.*", "seed", "copies", "n")
    rows = materialize(_surroundings(docs, places.withColumn("copies", F.when(F.col("n") > GROUP, 0).otherwise(F.col("copies"))), least), "surroundings")
    return spans.unionByName(_scan_groups(rows.filter("copies > 0"), least)).unionByName(_count_passages(rows.filter("copies = 0"), least))


def cut_spans(text: str | None, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, bytes]:
    """Size of the text, removed bytes, removed runs, and what is left."""
    data = (text or "").encode()
    kept, at, runs = [], 0, 0
    for start, end in sorted(zip(starts, ends, strict=True)):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, min(end, len(data)))
    kept.append(data[at:])
    left = b"".join(kept)
    return len(data), len(data) - len(left), runs, left


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Each document of ``docs(doc_id, text)`` without the passages that also start anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    bytes that are left; where a passage ends inside a character they are no valid text.

    All occurrences go, the first one too. Passages are judged on the texts as they came. A
    missing text counts as empty. Rows that repeat a ``doc_id`` must be equal, and repeat each
    other. A document without an id is left as it is, and not compared. Other columns are ignored.
    """
    spans = repeated_spans(docs, least).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans.start", "spans.end")

    def run(batches):
        for batch in batches:
            rows = [cut_spans(text, *(() if spans is None else spans.tolist() for spans in (starts, ends)))
                    for text, starts, ends in zip(batch["text"], batch["start"], batch["end"], strict=True)]
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return joined.mapInPandas(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def removal_digests(docs: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """``remove_repeats`` with a fingerprint of the kept bytes in their place."""
    return remove_repeats(docs, least).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
