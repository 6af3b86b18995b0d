"""Repair of broken conversations: make the turns alternate again at the least cost.

A conversation should be empty, or an optional system turn and then user and assistant in
turn, ending with the assistant. Its turns are aligned to each string of role initials of
that form whose length is near enough to pay off, by edit distance: a turn is kept, given
another role or deleted, or an empty one is inserted. The cheapest alignment known so far
bounds the band of the table that the next one fills in. Among equally cheap ones the audit
that sorts first wins: the edits in order, D(elete), I(nsert), K(eep) or R(erole).

Long conversations are aligned piece by piece. For each role that a piece may end with, the
cheapest way there is carried on, so the result is that of one table over all turns.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, DELETE, REROLE, UNFINISHED = 5, 2, 1, 5
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""
#: Turns that are aligned at once.
PIECE = 32
ROLES = {"u": "user", "a": "assistant"}
_LAST = re.compile(r"([^ \t-\r])[ \t-\r]*\Z")


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): nothing said, said before in the same role, or no end of a sentence."""
    faults, seen = [], set()
    for turn in turns:
        last = _LAST.search(turn[1])
        faults.append(BLANK if not last else DUPLICATE if turn in seen else TRUNCATED if last[1] not in ".!?" else SOUND)
        seen.add(turn)
    return faults


def align(roles: str, faults: list[str], target: str, limit: int) -> tuple[int, str] | None:
    """Cost and audit of the cheapest edits that give ``target``, or nothing if they cost more than ``limit``."""
    n, m = len(roles), len(target)
    usable = [0]  # of the first k turns, those that may stay
    for fault in faults:
        usable.append(usable[-1] + (fault not in (BLANK, DUPLICATE)))
    spare = limit - DELETE * (n - usable[-1])
    surplus = usable[-1] - m
    if spare < max(DELETE * surplus, -INSERT * surplus):
        return None
    before, after = min(spare // DELETE, surplus + spare // INSERT), min(spare // INSERT, spare // DELETE - surplus)
    beyond = limit + 1
    rows = [[beyond] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        row, below = rows[i], rows[i + 1]
        stays = i < n and faults[i] not in (BLANK, DUPLICATE)
        extra = UNFINISHED if stays and faults[i] == TRUNCATED else 0
        for j in range(min(m, usable[i] + after), max(0, usable[i] - before) - 1, -1):
            cost = 0 if i == n and j == m else DELETE + below[j]
            if j < m:
                if stays and roles[i] == target[j]:
                    cost = min(cost, extra + below[j + 1])
                elif stays and target[j] in ROLES:
                    cost = min(cost, extra + REROLE + below[j + 1])
                if target[j] in ROLES:
                    cost = min(cost, INSERT + row[j + 1])
            row[j] = min(cost, beyond)
    if rows[0][0] > limit:
        return None
    i, j, audit = 0, 0, []
    while i < n or j < m:
        if i < n and rows[i][j] == DELETE + rows[i + 1][j]:
            audit.append("D")
            i += 1
        elif j < m and target[j] in ROLES and rows[i][j] == INSERT + rows[i][j + 1]:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if roles[i] == target[j] else "R")
            i, j = i + 1, j + 1
    return rows[0][0], "".join(audit)


def targets(last: str, length: int) -> list[str]:
    """The role strings of this length that may follow a turn of role ``last``; that is empty at the start."""
    pairs = "ua" * (length // 2 + 1)
    if last == "u":
        return [pairs[1:length + 1]]
    return [pairs[:length]] if last or not length else [pairs[:length], "s" + pairs[:length - 1]]


def cheapest_audit(roles: str, faults: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns with these role initials and faults."""
    ways = {"": (0, "")}
    for start in range(0, len(roles), PIECE):
        part, part_faults = roles[start:start + PIECE], faults[start:start + PIECE]
        final = start + PIECE >= len(roles)
        usable = sum(fault not in (BLANK, DUPLICATE) for fault in part_faults)
        onward: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in ways.items():
            # inserting a turn costs more than deleting one, so two more than there are reach every ending
            for length in sorted(range(usable + 3), key=lambda m: abs(m - usable)):
                for target in targets(last, length):
                    end = target[-1:] or last
                    if final and end not in ("", "a"):
                        continue
                    limit = onward[end][0] - cost if end in onward else DELETE * len(part) + INSERT * length
                    if found := align(part, part_faults, target, limit):
                        way = cost + found[0], audit + found[1]
                        onward[end] = min(onward.get(end, way), way)
        ways = onward
    return min(ways[end] for end in ("", "a") if end in ways)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    out, rest = [], iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit in "IR":
            role = ROLES["a" if out and out[-1][0][:1] == "u" else "u"]
        if edit != "D":
            out.append((role, text))
    return out


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, turns array<struct<role: string, text: string>>")


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """The values of ``REPORT`` after the id for one conversation: its faults, the edits and the repaired turns."""
    known = [n for n in numbers if n is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    faults = find_faults(turns)
    roles = "".join(role[:1] or " " for role, _ in turns)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
    cost, audit = cheapest_audit(roles, faults)
    fixed = [{"role": role, "text": text} for role, text in apply_audit(turns, audit)]
    return gaps, *(faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit, fixed


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row of ``REPORT`` for each ``conv_id`` of ``turns(conv_id, turn, role, text)``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each
    other. Turns are ordered by number, a missing number first; equal numbers by role, then text.
    A missing role or text counts as one space, so such a text is blank and such a role is
    replaced. Repeated rows are duplicates. With ``conversations(conv_id)`` exactly these are
    reported; those without turns get zeros and an empty audit. Other columns are ignored.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        # grouping brings missing ids together, which a join alone would not
        wanted = conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "_wanted")
        grouped = wanted.join(grouped, F.col("_wanted").eqNullSafe(F.col("conv_id")), "left").select(F.col("_wanted").alias("conv_id"), "turns")

    def run(batches):
        for batch in batches:
            rows = []
            for found in batch["turns"]:
                found = [] if found is None else list(found)
                numbers = [None if t["turn"] is None else int(t["turn"]) for t in found]
                rows.append(repair(numbers, [(t["role"], t["text"]) for t in found]))
            out = pd.DataFrame(rows, columns=["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])
            out.insert(0, "conv_id", batch["conv_id"].astype("Int64"))
            yield out

    return grouped.mapInPandas(run, REPORT)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_conversations`` with a fingerprint of the repaired turns, one ``role:text`` a line, in their place."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    report = repair_conversations(turns, conversations)
    return report.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
