"""Conversation repair against a search through all edits."""

import heapq
import itertools
import random

import pytest

from ordermart.llm import conversations as c


def searched(turns):
    """Cheapest edits by a plain search over (place, last role), alphabetically first among equals."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, after = heapq.heappop(heap)
        if (i, after) in done:
            continue
        done.add((i, after))
        if i == len(turns) and after in ("", "a"):
            return cost, audit
        if i < len(turns):
            t = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, after))
            if t != c.GONE:
                extra = 3 if t.isupper() else 0
                if t.lower() == c.FOLLOWING[after] or (t.lower() == "s" and after == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, t.lower()))
                heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, c.FOLLOWING[after]))
        heapq.heappush(heap, (cost + 3, audit + "I", i, c.FOLLOWING[after]))


def test_all_short_conversations_get_the_cheapest_repair():
    for n in range(5):
        for turns in itertools.product("suaUA-x", repeat=n):
            assert c.cheapest_repair("".join(turns)) == searched(turns)


@pytest.mark.parametrize("piece", [3, 32])
def test_long_conversations_get_the_cheapest_repair_in_pieces(monkeypatch, piece):
    monkeypatch.setattr(c, "PIECE", piece)
    made = random.Random(4)
    for n in [7, 12, 33, 64, 90]:
        for _ in range(6):
            turns = "".join(made.choice("uauauauaSUAsx--") for _ in range(n))
            assert c.cheapest_repair(turns) == searched(turns)


def test_faults_and_repaired_turns(spark):
    # Made-up turns with each fault, a NULL turn number, NULLs and repeated rows.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Hi there"), (1, 3, "assistant", "Hi there"),
        (2, 5, "assistant", "Yes."), (2, None, "user", "Is it?"),
        (3, 1, "user", " \t"), (3, 2, None, None),
        (4, 0, "tool", "42."), (4, 1, "user", "Thanks!"),
    ]
    df = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in c.repair_conversations(df).collect()}
    assert tuple(found[1])[1:8] == (1, 0, 1, 1, 1, 7, "KKKD")
    assert [tuple(t) for t in found[1].turns] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi there")]
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(found[3])[1:8] == (0, 2, 0, 0, 1, 8, "DD") and found[3].turns == []
    assert (found[4].cost, found[4].audit) == (6, "RR")
    assert [t.role for t in found[4].turns] == ["user", "assistant"]
    assert c.repair_conversations(df.limit(0)).count() == 0
