"""Token alignment against both tokenizers run on whole texts."""

import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from ordermart.llm import tokenizers as t


def plainly(tools, text):
    """(first ids, second ids, groups, links) from the whole text, compared byte by byte."""
    if not text:
        return [], [], "", []
    a = tools.first.encode(" " + text, add_special_tokens=False).ids
    b = tools.second.encode(text)
    whole = (" " + text).encode()
    if b"".join(tools.first_bytes[i] for i in a) != whole or b"".join(tools.second_bytes[i] for i in b) != whole:
        return [], [], "", []
    groups, links, x, y, at_a, at_b = [], [], [], [], 0, 0
    rest_a, rest_b = list(a), list(b)
    while rest_a or rest_b:
        if at_a <= at_b:
            x.append(rest_a.pop(0))
            at_a += len(tools.first_bytes[x[-1]])
        else:
            y.append(rest_b.pop(0))
            at_b += len(tools.second_bytes[y[-1]])
        if at_a == at_b:
            groups.append(f"{','.join(map(str, x))}|{','.join(map(str, y))}")
            links.append((x[-1], y[-1]))
            x, y = [], []
    return a, b, ";".join(groups), links


@pytest.fixture(scope="module")
def tools():
    return t.Aligner(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def texts():
    made = random.Random(3)
    parts = ["word", "Größe", " ", "  ", "\n", " \n", "\t ", "don't", "1234567", "été", "漢字かな", "▁", " ", "\x00", "á",
             "\U0001f600", "<|endoftext|>", "</s>", "!?...", "x" * 40, ".", " the", " end"]
    return [None, "", " ", "   ", "\n", "a ", " a", "a▁b", *["".join(made.choices(parts, k=made.randrange(1, 40))) for _ in range(150)]]


def test_texts_align_as_if_they_were_read_whole(spark, tools, texts):
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, n_a int")
    want = [plainly(tools, x) for x in texts]
    totals = Counter(link for w in want for link in w[3])
    most = Counter()
    for (_, b), n in totals.items():
        most[b] = max(most[b], n)
    for chars in (t.PIECE_CHARS, 9):
        aligned = t.aligned_tokens(docs, piece_chars=chars).checkpoint()
        found, counts = ({r.doc_id: r for r in df.collect()} for df in (aligned, t.link_counts(aligned)))
        for i, (a, b, groups, links) in enumerate(want):
            assert (found[i].n_a, found[i].n_b, found[i].n_groups, found[i].groups) == (len(a), len(b), len(links), groups), texts[i]
            assert tuple(counts[i])[1:] == (len(links), sum(totals[x] == most[x[1]] for x in links), sum(totals[x] for x in links))


def test_fragments_join_in_any_order(tools, texts):
    made = random.Random(5)
    for text in filter(None, texts[40:]):
        text = " " + text
        cuts = sorted(made.sample(range(len(text) + 1), min(5, len(text))))
        parts = [tools.fragment(text[i:j]) for i, j in zip([0, *cuts], [*cuts, len(text)])]
        want = tools.closed([text])[0]
        while len(parts) > 1:
            i = made.randrange(len(parts) - 1)
            parts[i : i + 2] = [tools.join(*parts[i : i + 2])]
        found = tools.whole(parts[0])
        assert found[:5] == want[:5] or not want.same and not found.same
        assert dict(zip(found.pairs, found.counts)) == dict(zip(want.pairs, want.counts))


def test_empty_table(spark):
    assert t.aligned_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_of_a_large_batch_are_held_a_portion_at_a_time():
    texts = ["word " * 2000] * 3000 + [None, ""]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    found, most = [], 0
    tracemalloc.start()
    for docs, part in t.portions(batch):
        found += docs
        most = max(most, sum(map(len, part)))
        assert all(p == (" " + texts[d] if texts[d] else "") for d, p in zip(docs, part))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == list(range(len(texts)))
    assert most <= 1.01 * t.PORTION_CHARS
    assert peak < sum(len(x or "") for x in texts) / 2
