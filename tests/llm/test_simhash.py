"""SimHash groups against fingerprints by the definition and all pairs compared."""

import random

import xxhash
from pyspark.sql import functions as F

from ordermart.llm import simhash


def by_definition(text):
    words = "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def grouped(prints):
    """Smallest reachable id by comparing all pairs."""
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups_match_the_definition(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 7)
    made = random.Random(1)
    words = ["Ein", "zwei", "DREI", "Ünf", "sechs ", "7"]
    texts = [None, "", " \t\n", "one", "One", "two words", "\x1c odd \x85 blanks"]
    for _ in range(60):
        text = [made.choice(words) for _ in range(made.randrange(1, 60))]
        texts += [" ".join(text), "\n".join(text), " ".join(text + ["x"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("other"))
    found = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    prints = {i: by_definition(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == grouped(prints)
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_every_pair_within_two_bits_is_connected(spark):
    made = random.Random(2)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        value = made.getrandbits(64)
        for _ in range(6):
            values.add(value)
            value ^= 1 << made.randrange(64) | 1 << made.randrange(64)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    assert all((signed[a] ^ signed[b]).bit_count() <= 2 for a, b in links)
    group = {v: v for v in signed}
    for _ in range(20):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == grouped(signed)
