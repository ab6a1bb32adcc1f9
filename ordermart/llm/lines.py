"""Drop lines that many documents repeat, by probing a sharded minimal perfect hash.

Line keys that enough documents hold are indexed: a minimal perfect hash gives
each key its own place in arrays of fingerprints, document counts and last
documents.  Every shard of the index is built in a task of its own.  Documents
then look their lines up in the arrays; no line is joined.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A line's key is stripped of these characters at both ends.
BLANKS = " \t\n\x0b\x0c\r"
#: Shorter keys, in code points, are never dropped.
MIN_CHARS = 40
#: Keys in fewer documents are never dropped.
MIN_DOCS = 5
#: Keys in one shard of the index, about.
SHARD_KEYS = 1 << 18
#: The arrays (about 29 bytes a key) are sent to every worker up to this many keys.
BROADCAST_KEYS = 1 << 21


def line_key(line: str, min_chars: int) -> tuple[int, int] | None:
    """128 bits that stand for the line's key, or None if it is too short."""
    line = line.strip(BLANKS)
    if len(line) < min_chars:
        return None
    digest = blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


class LineIndex:
    """A minimal perfect hash over 64-bit keys, with arrays in its order.

    Each level is a bit array.  A key that alone claims its bit stays on the
    level, and the bits set before it give its place; the others go on to the
    next level.  Every other level looks at the key's mark too, so that keys which
    agree in these 64 bits part there.
    """

    def __init__(self, keys: np.ndarray, marks: np.ndarray, docs: np.ndarray, last: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        rest, offset = np.arange(len(keys)), 0
        while len(rest):
            bits = 64 * (len(rest) // 32 + 1)
            at = _spread(keys[rest], marks[rest], len(self.levels)) % np.uint64(bits)
            alone = np.bincount(at.astype(np.int64), minlength=bits) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = offset + np.concatenate(([0], np.cumsum(np.bitwise_count(words))[:-1])).astype(np.int64)
            self.levels.append((words, before))
            offset += int(alone.sum())
            rest = rest[~alone[at.astype(np.int64)]]
        place = self.places(keys, marks)
        self.marks, self.docs, self.last = (np.empty_like(x) for x in (marks, docs, last))
        self.marks[place], self.docs[place], self.last[place] = marks, docs, last

    def places(self, keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Each key's place; any place, or -1, for a key that is not in the index."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (words, before) in enumerate(self.levels):
            at = _spread(keys[open_], marks[open_], level) % np.uint64(64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[hit]] = (before[word] + np.bitwise_count(below))[hit]
            open_ = open_[~hit]
        return found

    def dropped(self, keys: np.ndarray, marks: np.ndarray, docs: np.ndarray, min_docs: int) -> np.ndarray:
        """Whether a line goes: enough documents hold its key, and this is not the last of them."""
        if not len(self.last):
            return np.zeros(len(keys), bool)
        place = self.places(keys, marks)
        known = (place >= 0) & (self.marks[place] == marks)
        return known & (self.docs[place] >= min_docs) & (self.last[place] != docs)


def _spread(keys: np.ndarray, marks: np.ndarray, level: int) -> np.ndarray:
    """Another hash of the keys for each level."""
    x = (keys ^ marks if level % 2 else keys).view(np.uint64)
    x = (x + np.uint64((level * 0x9E3779B97F4A7C15) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key, mark, doc_id): each long enough line key of a document once."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (*key, doc)
                for doc, text in zip(batch["doc_id"], batch["text"])
                for key in {line_key(x, min_chars) for x in text.split("\n") if len(x) >= min_chars} - {None}
            ]
            yield pd.DataFrame(rows, columns=["key", "mark", "doc_id"])

    long_enough = docs.select("doc_id", "text").filter(F.length("text") >= min_chars)
    return long_enough.mapInPandas(keys, "key long, mark long, doc_id long")


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``text`` rid of repeated lines, and ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` code points in at least ``min_docs``
    documents loses its lines everywhere but in the document with the largest
    ``doc_id`` that holds it, which keeps them all.  A NULL text is one empty
    line and becomes the empty text.  ``doc_id`` is a unique whole number.  Every
    other column is kept as it is, except that ``n_lines`` and ``n_dropped`` are
    replaced.

    The arrays are sent to the workers while they are small.  Beyond
    ``BROADCAST_KEYS`` repeated keys the index is sent in portions, one after the
    other.  Each portion is probed by the keys that fall into it, and what a document
    must drop is then gathered by its id.
    """
    keys = line_keys(docs, min_chars)
    frequent = (
        keys.groupBy("key", "mark").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
        .filter(F.col("docs") >= min_docs).checkpoint()
    )
    n_keys = frequent.count()
    if n_keys > BROADCAST_KEYS:
        drops = _probe_in_portions(keys.checkpoint(), frequent, n_keys, min_docs).groupBy("doc_id").agg(
            F.collect_list("key").alias("_drops"))
        docs = docs.join(drops, "doc_id", "left")
        found = _rewriter(None, min_docs, min_chars)("doc_id", "text", "_drops")
    else:
        index = docs.sparkSession.sparkContext.broadcast(build_index(frequent, n_keys))
        docs = docs.withColumn("_drops", F.lit(None).cast("array<long>"))
        found = _rewriter(index, min_docs, min_chars)("doc_id", "text", "_drops")
    return (
        docs.withColumn("_found", found)
        .withColumns({c: F.col(f"_found.{c}") for c in ("text", "n_lines", "n_dropped")})
        .drop("_found", "_drops")
    )


def _probe_in_portions(keys: DataFrame, frequent: DataFrame, n_keys: int, min_docs: int) -> DataFrame:
    """(doc_id, key): the keys whose lines each document loses, with one portion of the index in memory at a time."""
    portions = n_keys // max(BROADCAST_KEYS, 1) + 1
    found = []
    for portion in range(portions):
        # The upper bits choose the portion, as the lower ones choose the shard in it.
        own = F.pmod(F.shiftright("key", 32), F.lit(portions)) == portion
        part = frequent.filter(own)
        index = keys.sparkSession.sparkContext.broadcast(build_index(part, part.count()))

        def probe(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            shards = [pickle.loads(x) for x in index.value]
            for batch in batches:
                key, mark, doc = (batch[c].to_numpy(np.int64) for c in ("key", "mark", "doc_id"))
                yield batch.loc[_dropped(shards, key, mark, doc, min_docs), ["doc_id", "key"]]

        found.append(keys.filter(own).mapInPandas(probe, "doc_id long, key long").checkpoint())
        index.destroy()
    return reduce(DataFrame.unionAll, found)


def _dropped(shards: list[LineIndex], keys: np.ndarray, marks: np.ndarray, docs: np.ndarray, min_docs: int) -> np.ndarray:
    """Whether each line goes, looked up in the shard of its key."""
    gone = np.zeros(len(keys), bool)
    for s, shard in enumerate(shards):
        own = keys % len(shards) == s
        gone[own] = shard.dropped(keys[own], marks[own], docs[own], min_docs)
    return gone


def build_index(frequent: DataFrame, n_keys: int) -> list[bytes]:
    """The index of the keys in ``frequent``, one pickled :class:`LineIndex` for each shard."""
    shards = n_keys // SHARD_KEYS + 1

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        index = LineIndex(*(rows[c].to_numpy(np.int64) for c in ("key", "mark", "docs", "last")))
        return pd.DataFrame({"shard": [key[0]], "index": [pickle.dumps(index)]})

    built = (
        frequent.groupBy(F.pmod("key", F.lit(shards)).cast("int").alias("shard"))
        .applyInPandas(build, "shard int, index binary").collect()
    )
    nothing = pickle.dumps(LineIndex(*[np.empty(0, np.int64)] * 4))
    by_shard = {r["shard"]: bytes(r["index"]) for r in built}
    return [by_shard.get(s, nothing) for s in range(shards)]


def _rewriter(index, min_docs: int, min_chars: int):
    """A column function of (doc_id, text, keys to drop) that returns the text without repeated lines."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rewrite(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        shards = [pickle.loads(x) for x in index.value] if index else []
        for docs, texts, drops in batches:
            lines = [(text or "").split("\n") for text in texts]
            keyed = [
                (row, i, *key)
                for row, doc in enumerate(lines)
                for i, line in enumerate(doc)
                if len(line) >= min_chars and (key := line_key(line, min_chars))
            ]
            row, at, key, mark = np.array(keyed, np.int64).reshape(-1, 4).T
            gone = np.zeros(len(row), bool)
            if index:
                gone = _dropped(shards, key, mark, docs.to_numpy(np.int64)[row], min_docs)
            else:
                sets = {r: set(x) for r, x in enumerate(drops) if x is not None}
                gone[:] = [k in sets.get(r, ()) for r, k in zip(row.tolist(), key.tolist())]
            n_lines, n_dropped = [len(x) for x in lines], np.bincount(row[gone], minlength=len(lines))
            for r, i in zip(row[gone].tolist(), at[gone].tolist()):
                lines[r][i] = None
            yield pd.DataFrame({
                "text": ["\n".join(x for x in doc if x is not None) for doc in lines],
                "n_lines": n_lines,
                "n_dropped": n_dropped,
            })

    return rewrite
