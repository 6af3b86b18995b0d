import hashlib
import random

import pytest

from wearcast.llm import chat_repair as cr

SCHEMA = "conv_id bigint, turn bigint, role string, text string, turns string"


def cheapest_by_state(roles, faults):
    """Cost and audit by going through the turns one at a time, without any target."""
    def inserted(ways):
        for _ in range(3):
            for end, (cost, audit) in list(ways.items()):
                after = "a" if end == "u" else "u"
                ways[after] = min(ways.get(after, (10 ** 9, "")), (cost + 5, audit + "I"))
        return ways

    ways = inserted({"": (0, "")})
    for role, fault in zip(roles, faults, strict=True):
        onward = {}

        def add(end, cost, audit, onward=onward):
            onward[end] = min(onward.get(end, (10 ** 9, "")), (cost, audit))

        for end, (cost, audit) in ways.items():
            add(end, cost + 2, audit + "D")
            if fault not in ("blank", "duplicate"):
                extra, after = 5 * (fault == "truncated"), "a" if end == "u" else "u"
                add(after, cost + extra + (role != after), audit + ("K" if role == after else "R"))
                if role == "s" and not end:
                    add("s", cost + extra, audit + "K")
        ways = inserted(onward)
    return min(way for end, way in ways.items() if end in ("", "a"))


@pytest.mark.parametrize("piece", [32, 3, 1])
def test_audits_are_the_cheapest_and_sort_first(monkeypatch, piece):
    monkeypatch.setattr(cr, "PIECE", piece)
    rng = random.Random(piece)
    for _ in range(1500):
        n = rng.randrange(12)
        roles = "".join(rng.choice("uauauasx") for _ in range(n))
        faults = [rng.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cr.cheapest_audit(roles, faults) == cheapest_by_state(roles, faults), (roles, faults)


def test_a_long_conversation():
    roles = "ua" * 5_000
    faults = ["truncated" if k % 11 == 0 else "" for k in range(len(roles))]
    assert cr.cheapest_audit(roles, faults) == cheapest_by_state(roles, faults)


# made up: chats with missing, repeated and unfinished turns
TURNS = [
    (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi!", None), (1, 2, "assistant", "Hello.", None),
    (2, 3, "user", "One?", None), (2, 3, "user", "One?", None), (2, 7, "user", "Two. ", None), (2, None, "assistant", "cut off", None),
    (3, None, None, None, None), (3, None, "user", "", None),
    (None, 1, "user", "Who?", None), (None, 2, "assistant", "Nobody.", None),
]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    found = {r.conv_id: r for r in cr.repair_conversations(turns).collect()}
    assert {c: tuple(r[1:8]) for c, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 2, 5, "DKDR"), 3: (0, 2, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(t) for t in found[2].turns] == [("user", "One?"), ("assistant", "Two. ")]
    wanted = spark.createDataFrame([(2,), (2,), (5,), (None,)], "conv_id bigint")
    digests = {r.conv_id: r for r in cr.repair_digests(turns, wanted).collect()}
    assert set(digests) == {2, 5, None} and tuple(digests[5][1:8]) == (0, 0, 0, 0, 0, 0, "")
    assert digests[5].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert digests[2].repaired_sha256 == hashlib.sha256(b"user:One?\nassistant:Two. ").hexdigest()
    assert cr.repair_digests(turns.limit(0)).count() == 0
