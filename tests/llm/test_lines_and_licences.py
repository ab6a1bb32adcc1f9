"""Repeated lines against a plain count, at every index size; licences however they are wrapped."""

import random
import textwrap
from collections import defaultdict

import numpy as np
import pytest

from ordermart.llm import licences, lines
from ordermart.llm.licence_texts import TEXTS


def plainly(texts, min_docs, min_chars):
    holders = defaultdict(set)
    keys = {d: [x.strip(lines.BLANKS).encode().lower() for x in (t or "").split("\n")] for d, t in texts.items()}
    for d, found in keys.items():
        for k in found:
            if len(k.decode()) >= min_chars:
                holders[k].add(d)
    return {d: "\n".join(x for x, k in zip((t or "").split("\n"), keys[d])
                         if len(holders[k]) < min_docs or max(holders[k]) == d) for d, t in texts.items()}


@pytest.mark.parametrize("sent, shard", [(1 << 21, 1 << 18), (1 << 21, 8), (30, 8), (7, 3)])
def test_repeated_lines_are_dropped_with_an_index_of_any_size(spark, monkeypatch, sent, shard):
    monkeypatch.setattr(lines, "BROADCAST_KEYS", sent)
    monkeypatch.setattr(lines, "SHARD_KEYS", shard)
    made = random.Random(6)
    known = [f"line {i} of the Übung"[: made.randrange(8, 25)] for i in range(120)]
    texts = {d: "\n".join(made.choice(["", " ", "\t"]) + made.choice(known).upper() * made.randrange(1, 2) for _ in range(12)) for d in range(150)}
    texts |= {150: None, 151: "", 152: "\n\n", 153: known[0] + "\n" + known[0]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, min_docs=4, min_chars=10).collect()}
    assert found == plainly(texts, 4, 10)


def test_keys_that_share_their_first_half_are_told_apart():
    keys, marks = np.array([5, 5, 5, 9]), np.array([1, 2, 3, 1])
    index = lines.LineIndex(keys, marks, np.full(4, 7), np.arange(4))
    assert sorted(index.places(keys, marks)) == [0, 1, 2, 3]
    assert index.dropped(keys, marks, np.zeros(4, np.int64), 5).tolist() == [False, True, True, True]


def test_whole_licences_are_found_at_every_line_width(spark):
    owner = "Copyright (c) 2020 Jane Doe"  # made up
    rows = []
    for name, text in TEXTS.items():
        for width in range(60, 101):
            wrapped = "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in text.split("\n\n"))
            rows.append((len(rows), f"{owner}\n\n{wrapped}", name))
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    found = licences.find_licences(docs, licences.known_licences(spark)).where("line IS NULL")
    assert {(r.doc_id, r.licence) for r in found.collect()} == {(i, name) for i, _, name in rows}
