"""MinHash near-duplicates: a signature-coordinate inverted join.

A document is the set of its word shingles, and its signature is the least value of
that set under each of 64 hash functions. Two documents agree in a coordinate with the
chance that is their similarity, so similar ones collide in most coordinates.

1. Equal sets are one class, and only its first document goes on.
2. Documents are posted under each (coordinate, value). Values of one document are
   skipped. Of the others a document keeps its rarest: two documents with enough
   collisions must meet there as well.
3. In each posting list collisions are counted; pairs above the threshold form groups.
4. Inside a group the full sets are compared. Only these results decide.

A pair at the similarity limit stays below the collision threshold with a chance of
about one in 100,000. Long lists and large groups are cut into chunks, and each pair
of chunks is a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.components import components
from wearcast.session import materialize

COORDINATES, COLLISIONS = 64, 36
#: Documents of a posting list and of a group that are compared in one task, at most twice as many.
LIST_CHUNK, GROUP_CHUNK = 4096, 1024
#: Rows of three numbers that may be sent to every executor.
SMALL_TABLE = 1_000_000
_FACTORS = np.random.default_rng(7).integers(1, 2 ** 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, and the least similarity of two sets in percent."""

    words: int = 5
    percent: int = 80


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``text``, A-Z lower-cased.

    Fewer words than a shingle has count as one shingle; no words give an empty set.
    """
    hashes = [xxhash.xxh3_64_intdigest(word) for word in (text or "").encode().lower().split()]
    h = np.array(hashes, np.uint64)
    take = min(words, len(h))
    mixed = np.full(len(h) - take + 1 if take else 0, np.uint64(take))
    for k in range(take):
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + h[k:k + len(mixed)]
    return np.unique(mixed)


def signature(members: np.ndarray) -> np.ndarray:
    least = np.full(COORDINATES, 2 ** 64 - 1, np.uint64)
    for start in range(0, len(members), 256):
        np.minimum(least, (members[start:start + 256, None] * _FACTORS).min(0), out=least)
    return least


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and signature of each document."""
    def sketch(batches):
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "signature": [signature(s).view(np.int64) for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(sketch, "doc_id bigint, n_shingles bigint, set_key binary, signature array<bigint>")


def _chunk_pairs(rows: DataFrame, size: Column, chunk: int, member: str) -> DataFrame:
    """Add ``pair``: rows of a key with up to ``chunk`` rows share one; beyond that each pair of chunks has its own."""
    chunks = F.ceil(size / chunk).cast("int")
    own = F.pmod(F.xxhash64(member), chunks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), chunks - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    pairs = F.when(chunks > 1, F.filter(pairs, lambda p: p["i"] != p["j"])).otherwise(pairs)  # a chunk is whole in each of its pairs
    return rows.withColumn("pair", F.explode(pairs))


def group_by_links(ids: np.ndarray, linked) -> list[tuple[int, int]]:
    """(member, smallest member) of each group that links join.

    ``linked(k, others)`` says which of the rows ``others`` link to row k. A row in a group
    is compared only with rows that are in none yet.
    """
    ids_order = ids.argsort()
    free, out = ids_order, []
    while len(free) > 1:
        root, free = free[0], free[1:]
        waiting = [root]
        while waiting and len(free):
            hit = linked(waiting.pop(), free)
            found, free = free[hit], free[~hit]
            waiting += found.tolist()
            out += [(int(ids[k]), int(ids[root])) for k in found]
    return out


def _linked_rows(grouped: DataFrame, solve) -> DataFrame:
    """Apply ``solve(ids, values)`` to each row's ``docs``, an array of (doc_id, value); returns links a, b."""
    def run(batches):
        for batch in batches:
            links = []
            for docs in batch["docs"]:
                links += solve(np.array([d["doc_id"] for d in docs]), [d["value"] for d in docs])
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return grouped.select("docs").mapInPandas(run, "a bigint, b bigint")


def _by_collisions(ids: np.ndarray, codes: list[bytes]) -> list[tuple[int, int]]:
    table = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return group_by_links(ids, lambda k, others: (table[others] == table[k]).sum(1) >= COLLISIONS)


def _by_full_sets(percent: int):
    def solve(ids: np.ndarray, sets: list[bytes]) -> list[tuple[int, int]]:
        members = [np.frombuffer(s, np.uint64) for s in sets]
        sizes = np.array([len(m) for m in members])
        _, column, counts = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
        shared = np.cumsum(counts > 1) - 1  # what only one document has is in no intersection
        row, kept = np.repeat(np.arange(len(sets)), sizes), counts[column] > 1
        row, column = row[kept], shared[column[kept]]
        common, order = np.zeros((len(sets), len(sets)), np.float32), column.argsort(kind="stable")
        row, column = row[order], column[order]
        width = 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, (start, start + width))
            present = np.zeros((len(sets), width), np.float32)
            present[row[a:b], column[a:b] - start] = 1
            common += present @ present.T
        common = common.astype(np.int64)
        links = 100 * common >= percent * (sizes[:, None] + sizes - common)
        return group_by_links(ids, lambda k, others: links[k, others])

    return solve


def find_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Group the near-duplicates in ``docs(doc_id, text)``.

    Documents are linked when the intersection of their shingle sets has at least
    ``percent`` of the size of the union. Returns for each document ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``
    (whether that is its own).

    A missing or empty text has no shingles and is linked with nothing. Rows that repeat
    a ``doc_id`` are returned each, and grouped by their texts.
    """
    sketches = materialize(_sketches(docs, similarity.words), "sketches")
    known = sketches.filter("n_shingles > 0")
    classes = materialize(known.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.min_by("signature", "doc_id").alias("signature")), "classes")

    posts = classes.select(F.col("first_id").alias("doc_id"), F.posexplode("signature").alias("coordinate", "value"))
    shared = posts.groupBy("coordinate", "value").agg(F.count("*").alias("size")).filter("size > 1")
    # by rarity; a pair with enough collisions also meets in what is left after the last COLLISIONS - 1
    posted = (posts.join(shared, ["coordinate", "value"])
              .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("size", "coordinate", "value"))).alias("posts"))
              .filter(F.size("posts") >= COLLISIONS)
              .withColumn("posts", F.slice("posts", F.lit(1), F.size("posts") - (COLLISIONS - 1))))
    code = F.pandas_udf(lambda values: values.map(lambda v: v.astype(np.int64).view(np.uint8)[::8].tobytes()), "binary")
    codes = classes.select(F.col("first_id").alias("doc_id"), code("signature").alias("value"))
    lists = _chunk_pairs(posted.join(codes, "doc_id").withColumn("post", F.explode("posts")), F.col("post.size"), LIST_CHUNK, "doc_id")
    lists = lists.groupBy("post.coordinate", "post.value", "pair").agg(F.collect_list(F.struct("doc_id", "value")).alias("docs"))
    candidates = components(_linked_rows(lists.filter(F.size("docs") > 1), _by_collisions))
    return _decide(docs, sketches, classes, candidates, similarity)


def _decide(docs: DataFrame, sketches: DataFrame, classes: DataFrame, candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the full sets inside the candidate groups and label every document."""
    roots = candidates.groupBy("component").agg((F.count("*") + 1).alias("size"))
    members = (candidates.join(roots, "component").select(F.col("node").alias("member"), "component", "size")
               .unionByName(roots.select(F.col("component").alias("member"), "component", "size")))
    if candidates.count() < SMALL_TABLE:  # then the texts needn't be shuffled to find the members
        members = F.broadcast(members)
    full = F.pandas_udf(lambda texts: texts.map(lambda text: shingles(text, similarity.words).tobytes()), "binary")
    sets = (docs.select("doc_id", "text").join(members, F.col("doc_id") == F.col("member"))
            .select("doc_id", "component", "size", full("text").alias("value")))
    groups = _chunk_pairs(sets, F.col("size"), GROUP_CHUNK, "doc_id").groupBy("component", "pair")
    links = components(_linked_rows(groups.agg(F.collect_list(F.struct("doc_id", "value")).alias("docs")), _by_full_sets(similarity.percent)))
    return (sketches.join(classes.select("set_key", "first_id"), "set_key", "left").join(links, F.col("first_id") == F.col("node"), "left")
            .withColumn("component_id", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first_id")))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def keep_first_copies(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The documents of ``docs`` without those that near-duplicate one with a smaller id."""
    kept = find_near_duplicates(docs, similarity).filter("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col("doc_id") == F.col("_kept_id"), "left_semi")
