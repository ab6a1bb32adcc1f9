"""Repair the structure of conversations by aligning their turns with the pattern they should follow.

A good conversation is an optional system turn, then user and assistant in turn,
ending with the assistant.  The turns are aligned with such patterns of every
length that could be cheapest, as two strings are compared by edits.  The best cost
so far narrows the band of each comparison, and rules out lengths too far off.
Among equally cheap repairs the one whose edits read first in the alphabet counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs; a truncated turn that stays costs ``TRUNCATED`` more.
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: The role that must follow the given one; '' stands for the start.
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Turns that are aligned at once.  Longer conversations are aligned in pieces, for each role a piece could start after.
PIECE = 32
#: Stand for a turn that must go, and for one whose role is none of the three.
GONE, OTHER = "-", "x"


def _patterns(after: str, ends: str, length: int) -> Iterator[str]:
    """Role patterns of a length that may follow the role ``after`` and end in one of ``ends`` ('.' if nothing came yet)."""
    def alternating(first: str, n: int) -> str:
        return (first + FOLLOWING[first]) * (n // 2) + first * (n % 2)

    found = [alternating(FOLLOWING[after], length)]
    if after == "" and length:
        found.append("s" + alternating("u", length - 1))
    for pattern in found:
        if ((pattern or after)[-1:] or ".") in ends:
            yield pattern


def _bound(surplus: int) -> int:
    """The least cost of having this many turns too many, or too few."""
    return surplus * DELETE_COST if surplus > 0 else -surplus * INSERT_COST


def _align(turns: str, pattern: str, limit: float) -> tuple[float, str]:
    """The cheapest edits that turn ``turns`` into ``pattern``, if they cost no more than ``limit``."""
    n, m = len(turns), len(pattern)
    limit = min(limit, n * DELETE_COST + m * INSERT_COST)
    below, above = int(limit // DELETE_COST), int(limit // INSERT_COST)
    rest = [[inf] * (m + 1) for _ in range(n + 1)]  # cost of what is left from each pair of places
    rest[n][m] = 0

    def edits(i: int, j: int) -> Iterator[tuple[float, str, int, int]]:
        if i < n:
            yield DELETE_COST + rest[i + 1][j], DELETE, i + 1, j
        if j < m and pattern[j] in ROLES:
            yield INSERT_COST + rest[i][j + 1], INSERT, i, j + 1
        if i < n and j < m and turns[i] != GONE:
            stays = rest[i + 1][j + 1] + (TRUNCATED if turns[i].isupper() else 0)
            if turns[i].lower() == pattern[j]:
                yield stays, KEEP, i + 1, j + 1
            if pattern[j] in ROLES:
                yield REROLE_COST + stays, REROLE, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + above), max(0, i - below) - 1, -1):
            if (i, j) != (n, m) and _bound(i - j) + _bound((n - i) - (m - j)) <= limit:
                rest[i][j] = min((e[0] for e in edits(i, j)), default=inf)
    if rest[0][0] > limit:
        return inf, ""
    i = j = 0
    audit = []
    while (i, j) != (n, m):
        _, edit, i, j = min(edits(i, j))
        audit.append(edit)
    return rest[0][0], "".join(audit)


@lru_cache(1 << 16)
def _repair_piece(turns: str, after: str, ends: str) -> tuple[float, str]:
    """(cost, edits) of the cheapest repair that may follow ``after`` and ends in one of ``ends``."""
    gone = turns.count(GONE)
    stay, best = len(turns) - gone, (inf, "")
    for off in range(2 * len(turns) + 4):
        if gone * DELETE_COST + min(_bound(off), _bound(-off)) > best[0]:
            break
        for length in {stay - off, stay + off}:
            if length >= 0 and gone * DELETE_COST + _bound(stay - length) <= best[0]:
                for pattern in _patterns(after, ends, length):
                    best = min(best, _align(turns, pattern, best[0]))
    return best


def cheapest_repair(turns: str) -> tuple[int, str]:
    """(cost, edits) for turns given as the first letters of their roles.

    A capital marks a truncated turn, and ``GONE`` one that must be deleted.
    """
    reached = {"": (0, "")}  # the best way to end up after each role
    for at in range(0, len(turns), PIECE):
        piece, last = turns[at : at + PIECE], at + PIECE >= len(turns)
        found: dict[str, tuple[float, str]] = {}
        for after, (cost, audit) in reached.items():
            for ends in (".a",) if last else ".sua":
                more, edits = _repair_piece(piece, after, ends)
                if more < inf:
                    role = ends if last else ends.strip(".")
                    found[role] = min(found.get(role, (inf, "")), (cost + more, audit + edits))
        reached = found
    return min(reached.values())


def _repair(roles: list[str], texts: list[str]) -> tuple:
    """The faults, the cost, the edits and the repaired turns of one conversation."""
    seen, turns, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        end, initial = text.rstrip(BLANKS)[-1:], role[:1] if role[:1] in ("s", "u", "a") else OTHER
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append(GONE if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    firsts = [r[:1] for r in roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:]))
    cost, audit = cheapest_repair("".join(turns))
    rows, after, repaired = iter(zip(roles, texts)), "", []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit != DELETE:
            after = role[:1] if edit == KEEP else FOLLOWING[after]
            repaired.append((role if edit == KEEP else ROLES[after], text))
    return *faults.values(), illegal, cost, audit, [r for r, _ in repaired], [t for _, t in repaired]


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    the turns with that fault, each by its first one; ``illegal`` the neighbours whose
    roles may not follow each other.  ``cost`` and ``audit`` are those of the repair:
    one letter per edit, for keep, rerole, delete and insert.  ``turns`` has the role
    and text of each turn that results; it can be empty.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns count in order of ``turn``, NULL first, then role and text.
    NULL roles and texts count as empty.  A conversation is one training record, so
    it is put together in one row, whatever its length.
    """
    def text(name: str):
        return F.coalesce(name, F.lit("")).alias(name)

    whole = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("_"))
    numbers = F.array_compact(F.array_distinct("_.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    whole = whole.select("conv_id", gaps.alias("gaps"), F.col("_.role").alias("roles"), F.col("_.text").alias("texts"))
    found = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "new_roles", "new_texts"]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_repair(list(r), list(t)) for r, t in zip(batch["roles"], batch["texts"])]
            yield pd.concat([batch[["conv_id", "gaps"]], pd.DataFrame(rows, columns=found)], axis=1)

    kind = whole.schema["conv_id"].dataType.simpleString()
    repaired = whole.mapInPandas(repair, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                                 "illegal long, cost long, audit string, new_roles array<string>, new_texts array<string>")
    turns = F.transform(F.arrays_zip("new_roles", "new_texts"), lambda t: F.struct(
        t["new_roles"].alias("role"), t["new_texts"].alias("text")))
    return repaired.select("conv_id", "gaps", *found[:6], turns.alias("turns"))
