"""Align the tokens that two tokenizers make of the same text.

Tokens of both are cut into groups wherever two of them end at the same byte; the
two that do are linked.  Both tokenizers start anew at a blank after a word, so a
text is put together from its words, and words that many texts share are read once.

A very long text is cut into pieces of fixed size that many tasks work on.  A piece
does not know how its first and last word go on.  So it is turned into a fragment:
an open beginning, the groups in between, and an open end.  Neighbouring fragments
join into one, in any order, by closing the words where they meet; a few rounds of
joining leave one fragment for each text.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import broadcast_if_small

#: File names of the byte-level and the piece tokenizer, in the folder that ``TOKENIZER_DIR`` names if none is given.
FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Characters of a text that are worked on as one piece, and fragments that are joined at once.
PIECE_CHARS = 1 << 20
FAN_IN = 16
#: Characters of texts whose words are looked up together, and of distinct words that are read as one text.
PORTION_CHARS = 1 << 21
READ_CHARS = 1 << 15
#: Linked token pairs that may be sent to every task.
SMALL_PAIRS = 2_000_000

#: A blank right after a word: no token of either tokenizer reaches across.
WORD_START = re.compile(r"(?<=\S)(?= )")
#: White space before a blank, which makes that blank no word start.
BLANK_RUN = re.compile(r"\s ")
#: How the first tokenizer splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Beyond these, libraries may differ in what they take for a letter, so the tokenizer's own is asked.
NOT_LATIN = re.compile("[^\x00-\u024f]")
_FRAGMENT = ("doc_id long, piece long, n_a long, n_b long, n_groups long, same boolean, open boolean, head string, "
             "groups string, tail string, pairs array<long>, counts array<long>")


class Tokens(NamedTuple):
    """What two tokenizers make of some whole words: token counts, groups, links and whether both kept all bytes."""

    n_a: int
    n_b: int
    n_groups: int
    same: bool
    groups: str
    pairs: np.ndarray
    counts: np.ndarray


NOTHING = Tokens(0, 0, 0, True, "", np.zeros(0, np.int64), np.zeros(0, np.int64))


class Words(NamedTuple):
    """What is known of distinct words: counts, groups and the place of each word's first link in ``pairs``."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    same: np.ndarray
    groups: np.ndarray
    pairs: np.ndarray
    starts: np.ndarray


class Fragment(NamedTuple):
    """A part of a text: unless it is ``open`` throughout, whole words between an open head and an open tail."""

    open: bool
    head: str
    closed: Tokens | None
    tail: str


def _byte_values() -> dict[str, int]:
    """The byte that each character stands for in a byte-level vocabulary.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _words(text: str) -> list[str]:
    """The words of a text, each without the blank that it starts with."""
    if BLANK_RUN.search(text):
        return [w[1:] for w in WORD_START.split(text)]
    return text.split(" ")[1:]


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        path = os.path.join(folder, FIRST)
        self.first = Tokenizer.from_file(path)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND))
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        values = _byte_values()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = bytes(map(values.__getitem__, token))
        self.quick = tiktoken.Encoding("first", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            t: i for i, t in enumerate(self.first_bytes) if t})
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{SECOND} has pieces that reach across words")
        self.second_bytes = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.first_bytes, self.second_bytes)]
        # A token's number as text, with what follows it inside its group and at the end of its half.
        self.names = [[np.array([f"{i}{mark}" for i in range(len(tokens))], object) for mark in "," + end]
                      for tokens, end in ((self.first_bytes, "|"), (self.second_bytes, ";"))]

    def _encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """The tokens of texts that start with a blank; None where a tokenizer changes the text."""
        found = []
        # The second tokenizer adds the blank itself, unless nothing follows it.
        seconds = self.second.encode([t[1:] for t in texts], num_threads=1)
        for text, b in zip(texts, seconds):
            a = self.first.encode(text, add_special_tokens=False).ids if NOT_LATIN.search(text) else self.quick.encode_ordinary(text)
            b = b or [self.second.piece_to_id("▁")]
            same = b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b)) == text.encode()
            found.append((a, b) if same else None)
        return found

    def _learn(self, words: list[str]) -> Words:
        """Align the tokens of distinct words, given without the blank that each starts with.

        Words are read many at a time, as a text.  Only one that ends in white space
        could change the next, so it is read alone; so are words next to one that a
        tokenizer changes.
        """
        order, texts, text, held = [], [], [], 0
        alone = [i for i, w in enumerate(words) if not w or w[-1].isspace()]
        single = set(alone)
        for i, word in enumerate(words):
            if i not in single:
                text.append(i)
                held += len(word)
                if held >= READ_CHARS:
                    texts.append(text)
                    text, held = [], 0
        texts += [text] * bool(text) + [[i] for i in alone]
        same, firsts, seconds = np.ones(len(words), bool), [], []
        while texts:
            again = []
            for members, tokens in zip(texts, self._encode([" " + " ".join([words[i] for i in t]) for t in texts])):
                if tokens:
                    order += members
                    firsts.append(tokens[0])
                    seconds.append(tokens[1])
                elif len(members) > 1:
                    again += [members[: len(members) // 2], members[len(members) // 2 :]]
                else:
                    same[members] = False
            texts = again
        a, b = (np.fromiter(chain.from_iterable(t), np.int64) for t in (firsts, seconds))
        ends_a, ends_b = (np.cumsum(size[t]) for size, t in zip(self.sizes, (a, b)))
        word_ends = np.cumsum([len(words[i].encode()) + 1 for i in order], dtype=np.int64)
        common, i, j = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)

        # In the text of the groups, a group's first tokens stand before its second ones.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        parts = np.empty(len(a) + len(b), object)
        for tokens, group, last, at, names in (
            (a, group_a, i, np.concatenate(([0], j[:-1] + 1))[: len(j)], self.names[0]), (b, group_b, j, i + 1, self.names[1])):
            named = names[0][tokens]
            named[last] = names[1][tokens[last]]
            parts[np.arange(len(tokens)) + at[group]] = named
        text = "".join(parts.tolist())
        upto = np.concatenate(([0], np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))))[i + j + 2]

        counts = [np.zeros(len(words), np.int64) for _ in range(3)]
        for held, ends in zip(counts, (ends_a, ends_b, common)):
            held[order] = np.bincount(np.searchsorted(word_ends, ends), minlength=len(order))
        groups, starts, first, at = np.full(len(words), "", object), np.zeros(len(words), np.int64), 0, 0
        for word, n in zip(order, counts[2][order].tolist()):
            starts[word], first = first, first + n
            at, start = upto[first - 1], at
            groups[word] = text[start:at]
        return Words(*counts, same, groups, a[i] << 32 | b[j], starts)

    def closed(self, texts: list[str]) -> list[Tokens]:
        """Align texts of whole words: each starts with a blank, or is empty."""
        split = [_words(t) for t in texts]
        sizes = np.array([len(words) for words in split])
        index: dict[str, int] = defaultdict(count().__next__)  # numbers words as they come
        word = np.fromiter(map(index.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        distinct = list(index)
        del split, index
        if not distinct:
            return [NOTHING] * len(texts)
        known, doc = self._learn(distinct), np.repeat(np.arange(len(texts)), sizes)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        groups = known.groups[word]
        sums = [np.diff(np.concatenate(([0], np.cumsum(k[word])))[bounds]) for k in (known.n_a, known.n_b, known.n_groups, ~known.same)]

        # How often each text has each word, and from that each pair.
        once, often = np.unique(doc * len(distinct) + word, return_counts=True)
        doc, word = np.divmod(once, len(distinct))
        n = known.n_groups[word]
        place = np.repeat(known.starts[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pairs, number = np.unique(known.pairs, return_inverse=True)
        keys, where = np.unique(np.repeat(doc, n) * len(pairs) + number[place], return_inverse=True)
        counts = np.bincount(where, np.repeat(often, n), len(keys)).astype(np.int64)
        doc, pair = np.divmod(keys, max(len(pairs), 1))
        cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
        found = []
        for d in range(len(texts)):
            part, text = slice(cuts[d], cuts[d + 1]), "".join(groups[bounds[d] : bounds[d + 1]].tolist())[:-1]
            found.append(Tokens(*(int(s[d]) for s in sums[:3]), not sums[3][d], text, pairs[pair[part]], counts[part]))
        return found

    def _one(self, text: str) -> Tokens:
        return self.closed([text])[0]

    def fragment(self, text: str) -> Fragment:
        """The fragment of a piece of text."""
        if (first := WORD_START.search(text)) is None:
            return Fragment(True, text, None, "")
        last = text.rfind(" ")
        while not WORD_START.match(text, last):
            last = text.rfind(" ", 0, last)
        return Fragment(False, text[: first.start()], self._one(text[first.start() : last]), text[last:])

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ones; how several are bracketed makes no difference."""
        if left.open and right.open:
            return self.fragment(left.head + right.head)
        if left.open:
            start = self.fragment(left.head + right.head)
            return right._replace(head=start.head) if start.open else Fragment(
                False, start.head, _sum([start.closed, self._one(start.tail), right.closed]), right.tail)
        if right.open:
            end = self.fragment(left.tail + right.head)
            return left._replace(tail=end.head) if end.open else Fragment(
                False, left.head, _sum([left.closed, self._one(end.head), end.closed]), end.tail)
        return Fragment(False, left.head, _sum([left.closed, self._one(left.tail + right.head), right.closed]), right.tail)

    def whole(self, part: Fragment) -> Tokens:
        """The tokens of a text that is complete, so that its first and last word are closed too."""
        if part.open:
            return self._one(part.head)
        return _sum([self._one(part.head), part.closed, self._one(part.tail)])


def _sum(parts: Iterable[Tokens]) -> Tokens:
    parts = list(parts)
    pairs, where = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    counts = np.zeros(len(pairs), np.int64)
    np.add.at(counts, where, np.concatenate([p.counts for p in parts]))
    return Tokens(*(sum(p[i] for p in parts) for i in range(3)), all(p.same for p in parts),
                  ";".join(p.groups for p in parts if p.groups), pairs, counts)


@lru_cache(1)
def _aligner(folder: str | None) -> Aligner:
    return Aligner(folder or os.environ["TOKENIZER_DIR"])


def _row(doc: int, piece: int, part: Fragment) -> tuple:
    t = part.closed or NOTHING
    return doc, piece, t.n_a, t.n_b, t.n_groups, t.same, part.open, part.head, t.groups, part.tail, t.pairs, t.counts


def _part(row) -> Fragment:
    return Fragment(row.open, row.head, None if row.open else Tokens(
        row.n_a, row.n_b, row.n_groups, row.same, row.groups, np.asarray(row.pairs), np.asarray(row.counts)), row.tail)


_COLUMNS = [c.split()[0] for c in _FRAGMENT.split(", ")]
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, counts array<long>"
_ALIGNED_ARROW = pa.schema([
    *[(c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups")], ("groups", pa.string()),
    *[(c, pa.list_(pa.int64())) for c in ("pairs", "counts")]])


def _finished(doc: int, tokens: Tokens) -> tuple:
    if not tokens.same:
        return doc, 0, 0, 0, "", [], []
    return doc, tokens.n_a, tokens.n_b, tokens.n_groups, tokens.groups, tokens.pairs, tokens.counts


def portions(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[str]]]:
    """The ids and texts of a batch, a portion at a time, so that only one is held as Python strings."""
    number = np.cumsum(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // PORTION_CHARS
    starts = np.unique(number, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(number)]):
        rows = batch.slice(start, end - start)
        yield rows["doc_id"].to_pylist(), [" " + t if t else "" for t in rows["text"].to_pylist()]


def aligned_tokens(docs: DataFrame, folder: str | None = None, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, pairs, counts): how the tokens of each whole text line up.

    A blank is put before every text, as the second tokenizer does.  ``groups``
    lists the token numbers: ``a1,a2|b1;a3|b2`` has two groups.  ``pairs`` has the
    linked tokens, the first one's number in the upper 32 bits, and ``counts`` how
    often each pair is linked.  NULL and empty texts, and those that a tokenizer
    changes, have no tokens.  ``folder`` holds the tokenizer files on every
    executor.  ``docs`` has a unique ``doc_id`` and ``text``; other columns are
    ignored.
    """
    out = [c.split()[0] for c in _ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _aligner(folder)
        for docs, texts in chain.from_iterable(map(portions, batches)):
            columns = zip(*map(_finished, docs, tools.closed(texts)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ALIGNED_ARROW)], schema=_ALIGNED_ARROW)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                text = " " + text
                for piece, start in enumerate(range(0, len(text), piece_chars)):
                    yield pd.DataFrame([(doc, piece, text[start : start + piece_chars])], columns=["doc_id", "piece", "text"])

    def fragments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = _aligner(folder)
        for batch in batches:
            yield pd.DataFrame([_row(r.doc_id, r.piece, tools.fragment(r.text)) for r in batch.itertuples()], columns=_COLUMNS)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        tools, rows = _aligner(folder), rows.sort_values("piece")
        first, *others = map(_part, rows.itertuples())
        for part in others:
            first = tools.join(first, part)
        return pd.DataFrame([_row(rows["doc_id"].iloc[0], rows["piece"].iloc[0] // FAN_IN, first)], columns=_COLUMNS)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools = _aligner(folder)
        for batch in batches:
            yield pd.DataFrame([_finished(r.doc_id, tools.whole(_part(r))) for r in batch.itertuples()], columns=out)

    size = F.coalesce(F.char_length("text"), F.lit(0))
    texts = docs.select("doc_id", "text")
    short = texts.where(size < piece_chars).mapInArrow(align, _ALIGNED)
    long, longest = texts.where(size >= piece_chars), texts.agg(F.max(size)).first()[0] or 0
    if longest < piece_chars:
        return short
    pieces = long.mapInPandas(cut, "doc_id long, piece long, text string")
    joined = pieces.repartition("doc_id", "piece").mapInPandas(fragments, _FRAGMENT)
    left = longest // piece_chars + 1
    while left > 1:
        joined = joined.groupBy("doc_id", F.floor(F.col("piece") / FAN_IN)).applyInPandas(
            lambda key, rows: join(rows), _FRAGMENT)
        left = -(-left // FAN_IN)
    return short.unionByName(joined.mapInPandas(finish, _ALIGNED))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(doc_id, n_links, n_best, count_sum): how usual the links of each text are in the whole corpus.

    A pair counts as often as it is linked anywhere.  ``n_best`` links are the most
    usual ones of their second token.  ``aligned`` comes from :func:`aligned_tokens`
    and is read twice: pass a stored table.
    """
    links = aligned.select("doc_id", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("counts").alias("n"))))
    totals = links.groupBy("pair").agg(F.sum("n").alias("total")).withColumn(
        "token", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))).checkpoint()
    best = totals.groupBy("token").agg(F.max("total").alias("most"))
    usual = totals.join(best, "token").select("pair", "total", (F.col("total") == F.col("most")).alias("best")).checkpoint()
    found = links.join(broadcast_if_small(usual, SMALL_PAIRS), "pair").groupBy("doc_id").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    return aligned.select("doc_id").join(found, "doc_id", "left").fillna(0, ["n_links", "n_best", "count_sum"])
