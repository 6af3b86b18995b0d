"""Line dedup by pairwise alignment.

Text that repeats across documents stays in the first document that has it and is cut
from the later ones. At least ``LEAST_WORDS`` words must repeat, in a row or over whole
lines in the same order, so short lines that many documents share, such as a licence
note, are left alone.

1. Each document is known by its lines and by hashes of short word runs, chosen so that
   two documents with ``LEAST_WORDS`` equal words in a row have one in common.
2. A later document is paired with the first document of each line or run it shares, and
   through rare lines with all others that have them. Pairs whose shared lines have too
   few words are dropped.
3. Each pair is aligned: equal word runs are found wherever they start, and equal lines
   are matched in their longest common order and grown word by word into the lines beside
   them. What is left is split into further chains of lines, so moved blocks are found too.
4. A run that the first document has may stand in a passage that only others share. Such
   passages are looked up whole, so the first document that has one is enough again, and
   the new pairs are aligned as well.
5. The later document loses the aligned words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.session import materialize

LEAST_WORDS = 50
#: A line is rare, and pairs all documents that have it, if they are at most so many.
FEW = 20
#: Of a line that repeats only in part, fewer words than this stay: they may be equal by chance.
LEAST_PART = 5
_WORD = re.compile(r"\S+\s*", re.ASCII)


def _joined(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    hashes = left * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + right
    return hashes ^ hashes >> np.uint64(29)


def passage_hashes(words: list[bytes], least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For every ``least_words`` words in a row the least hash of the short runs in them, and the hash of them all."""
    if len(words) < least_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, size = np.fromiter(map(crc32, words), np.uint64, len(words)), 1
    while size * 4 <= least_words and size < 16:
        hashes, size = _joined(hashes[:-size], hashes[size:], size), size * 2
    whole, held = hashes, size
    while held < least_words:
        step = min(held, least_words - held)
        whole, held = _joined(whole[:-step], whole[step:], held), held + step
    width, seen = least_words - size + 1, 1
    while seen < width:
        step = min(seen, width - seen)
        hashes, seen = np.minimum(hashes[:-step], hashes[step:]), seen + step
    return hashes.view(np.int64), whole.view(np.int64)


def longest_rising(values: list[int]) -> list[int]:
    """Indices of a longest strictly rising subsequence, by patience sorting."""
    tops, piles, before = [], [], []
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(k)
        k = before[k]
    return out[::-1]


def rising_chains(values: list[int]) -> list[list[int]]:
    """Indices of ``values`` as strictly rising chains: a longest one, then the rest split in one pass."""
    first = longest_rising(values)
    chains, tops, used = [], [], set(first)
    for k, value in enumerate(values):
        if k not in used:  # tops fall from chain to chain; the first one below the value takes it
            chain = bisect_left(tops, 1 - value)
            tops[chain:chain + 1] = [-value]
            if chain == len(chains):
                chains.append([])
            chains[chain].append(k)
    return [first, *chains]


class Outline:
    """A text's words by line, and the hashes of its passages."""

    def __init__(self, text: str, least_words: int = LEAST_WORDS) -> None:
        self.lines = [tuple(line.split()) for line in text.encode().split(b"\n")]
        self.words = [word for line in self.lines for word in line]
        self.starts = np.cumsum([0, *map(len, self.lines)]).tolist()
        self.runs, self.passages = passage_hashes(self.words, least_words)


def common_words(later: Outline, first: Outline, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Which words of the later text stand in passages that the first one has as well."""
    here, there = later.words, first.words
    edges = np.zeros(len(here) + 1, int)
    starts = np.flatnonzero(np.isin(later.passages, first.passages))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + least_words, -1)
    cut = edges.cumsum()[:-1] > 0

    spots, met = defaultdict(list), Counter()
    for m, line in zip(first.starts, first.lines, strict=False):
        spots[line].append(m)
    equal = []
    for k, line in zip(later.starts, later.lines, strict=False):
        if line and line in spots:  # the second such line goes with the second one there, and so on
            equal.append((k, spots[line][met[line] % len(spots[line])], len(line)))
            met[line] += 1
    equal = [(k, m, n) for k, m, n in equal if not cut[max(k - 1, 0):k + n + 1].all()]
    for chain in rising_chains([m for _, m, _ in equal]):
        if sum(equal[c][2] for c in chain) < least_words:
            continue
        for k, m, n in (equal[c] for c in chain):
            if not cut[max(k - 1, 0):k + n + 1].all():
                start, end, shift = k, k + n, m - k
                while start > 0 and start + shift > 0 and here[start - 1] == there[start + shift - 1]:
                    start -= 1
                while end < len(here) and end + shift < len(there) and here[end] == there[end + shift]:
                    end += 1
                cut[start:end] = True
    return cut


def without_words(text: str, cut: np.ndarray) -> tuple[str, int]:
    """The text without the marked words, and how many lines lost some."""
    kept, at, changed, gone = [], 0, 0, False
    for line in text.split("\n"):
        n = len(line.encode().split())
        marks, at = cut[at:at + n], at + n
        if n == 0 and gone and (at == len(cut) or cut[at]):
            changed += 1  # an empty line within a passage
        elif n and marks.all():
            changed, gone = changed + 1, True
        elif marks.sum() >= LEAST_PART:
            mark = iter(marks.tolist())
            kept.append(_WORD.sub(lambda word: "" if next(mark) else word[0], line).rstrip())
            changed, gone = changed + 1, bool(marks[-1])
        else:
            kept.append(line)
            gone = gone and n == 0
    return "\n".join(kept), changed


def document_pairs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id`` and ``first_id`` of documents that may share a passage, the later one first.

    ``others`` tells whether further documents have a run of words that the two share.
    """
    def outline(batches):
        """Keys of lines with their number of words, and of runs with 0."""
        for batch in batches:
            ids, keys, sizes = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                lines: Counter[int] = Counter()
                for line in (text or "").encode().split(b"\n"):
                    if words := line.split():
                        lines[xxhash.xxh3_64_intdigest(b" ".join(words)) >> 1] += len(words)
                runs = np.unique(passage_hashes((text or "").encode().split(), least_words)[0])
                ids.append(np.full(len(lines) + len(runs), doc_id, np.int64))
                keys += [np.fromiter(lines, np.int64, len(lines)), runs]
                sizes += [np.fromiter(lines.values(), np.int64, len(lines)), np.zeros(len(runs), np.int64)]
            if ids:
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "key": np.concatenate(keys), "n": np.concatenate(sizes)})

    keys = materialize(docs.select("doc_id", "text").mapInPandas(outline, "doc_id bigint, key bigint, n int"), "keys")
    keys = keys.repartition("key")  # one shuffle serves the counts and the join
    firsts = keys.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("holders"))
    shared = materialize(keys.join(firsts.filter("first_id < last_id"), "key").filter("doc_id > first_id"), "shared")
    is_run = F.col("n") == 0
    rare = shared.filter(F.col("holders").between(3, FEW) & ~is_run)
    others = rare.select("key", F.col("doc_id").alias("other_id"))
    pairs = shared.select("doc_id", "first_id", F.when(is_run, least_words).otherwise(F.col("n")).alias("n"), (is_run & (F.col("holders") > 2)).alias("others")).unionByName(
        rare.join(others, "key").filter("doc_id > other_id").select("doc_id", F.col("other_id").alias("first_id"), "n", F.lit(False).alias("others")))
    return (pairs.groupBy("doc_id", "first_id").agg(F.sum("n").alias("n"), F.max("others").alias("others"))
            .filter(F.col("n") >= least_words).drop("n"))


def align_pairs(texts: DataFrame, pairs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """For each pair the later ``doc_id`` and its aligned words, as ``edges``: start, end, start, end, ...

    ``passages`` holds hashes of passages around shared runs that the first document lacks.
    """
    # both sides are the same table under two names, so Spark shuffles it once
    aligned = (texts.alias("later").join(pairs.alias("pair"), F.col("later.doc_id") == F.col("pair.doc_id"))
               .join(texts.alias("first"), F.col("pair.first_id") == F.col("first.doc_id"))
               .select("later.doc_id", "later.text", F.col("first.text").alias("first_text"), "others"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first_text, first = None, None
        for batch in batches:
            found = []
            for text, other, others in zip(batch["text"], batch["first_text"], batch["others"], strict=True):
                if other != first_text:  # pairs with the same first document follow each other
                    first_text, first = other, Outline(other, least_words)
                later = Outline(text, least_words)
                cut = common_words(later, first, least_words)
                missing = np.zeros(0, np.int64)
                if others:
                    missing = np.setdiff1d(later.passages[np.isin(later.runs, first.runs)], first.passages)
                found.append((np.flatnonzero(np.diff(cut, prepend=False, append=False)), missing))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "edges": [e for e, _ in found], "passages": [p for _, p in found]})

    return aligned.mapInPandas(align, "doc_id bigint, edges array<int>, passages array<bigint>")


def repeated_words(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id`` and ``cuts``, the parts that earlier documents have as well."""
    texts = docs.select("doc_id", "text")
    pairs = materialize(document_pairs(docs, least_words), "pairs")
    aligned = materialize(align_pairs(texts, pairs, least_words), "aligned")

    passages = aligned.select("doc_id", F.explode("passages").alias("key"))
    firsts = passages.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).filter("first_id < last_id")
    further = (passages.join(firsts, "key").filter("doc_id > first_id").select("doc_id", "first_id").distinct()
               .join(pairs, ["doc_id", "first_id"], "left_anti").withColumn("others", F.lit(False)))
    further = materialize(further, "further-pairs")
    members = further.select(F.explode(F.array("doc_id", "first_id")).alias("doc_id")).distinct()
    aligned = aligned.drop("passages").unionByName(
        align_pairs(texts.join(members, "doc_id", "left_semi"), further, least_words).drop("passages"))
    return aligned.filter(F.size("edges") > 0).groupBy("doc_id").agg(F.collect_set("edges").alias("cuts"))


def _shorten(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, cuts, strict=True):
        if found is None:
            rows.append((None, 0))
        else:
            cut = np.zeros(len(text.encode().split()), bool)
            for start, end in np.concatenate(list(found)).reshape(-1, 2):
                cut[start:end] = True
            rows.append(without_words(text, cut))
    return pd.DataFrame(rows, columns=["text", "cut_lines"])


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``cut_lines``, how many lines lost words.

    Earlier and later go by ``doc_id``. A document of which everything repeats keeps an
    empty text. Missing and empty texts are returned as they are; so is text repeated only
    within one document. Rows that repeat a ``doc_id`` must be equal. ``n_chars``, if there
    is such a column, follows the text.
    """
    cuts = repeated_words(docs, least_words).select(F.col("doc_id").alias("_id"), F.col("cuts").alias("_cuts"))
    joined = docs.join(cuts, F.col("doc_id") == F.col("_id"), "left")
    shorten = F.pandas_udf(_shorten, "text string, cut_lines int")
    # texts that lose nothing don't go to Python
    joined = joined.withColumn("_short", shorten(F.when(F.col("_cuts").isNotNull(), F.col("text")), "_cuts"))
    shorter = F.col("_short.cut_lines") > 0
    joined = joined.withColumns({"text": F.when(shorter, F.col("_short.text")).otherwise(F.col("text")), "cut_lines": F.col("_short.cut_lines")})
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(shorter, length).otherwise(F.col("n_chars")))
    return joined.select(*docs.columns, "cut_lines") if "cut_lines" not in docs.columns else joined.select(*docs.columns)
