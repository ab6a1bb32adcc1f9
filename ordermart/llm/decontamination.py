"""Find benchmark items inside documents with SimHash windows and Hamming blocks.

Every item and every item-sized window of a document has a SimHash of its words.
Fingerprints are cut into one block more than the radius has bits, so two within
the radius agree on at least one block; those blocks index the items.  Candidates
within the radius are then compared exactly by their weighted word shingles.

A window can only be similar if it shares a shingle with an item, so windows that
lie away from every item shingle are passed over before they are fingerprinted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.spans import Words, chunks

#: Words in a shingle.
SHINGLE = 5
#: Windows with at least this weighted similarity to an item are leaks.
SIMILARITY = 0.8
#: Bits in which the fingerprints of a window and its item may differ, of 64.
RADIUS = 11
#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 50_000

#: Case and punctuation do not count: words are runs of letters, digits and non-ASCII bytes.
APART = np.ones(256, bool)
APART[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _encode(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass")


def simhash(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The 64-bit SimHash of the words in each window of ``length`` words."""
    if not len(starts):
        return np.empty(0, np.uint64)
    low, high = starts.min(), starts.max() + length
    bits = np.unpackbits(hashes[low:high].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
    ones = sums[starts - low + length] - sums[starts - low]
    return np.packbits(2 * ones > length, axis=1).view(np.uint64).reshape(-1)


def shingles(hashes: np.ndarray) -> Counter:
    """How often each shingle occurs; fewer words than a shingle has are one."""
    words = hashes.tolist()
    size = min(SHINGLE, len(words))
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two shingle counts."""
    common = sum((a & b).values())
    return common / (a.total() + b.total() - common) if common else 0.0


class Items:
    """Benchmark items, found by a block of their fingerprint."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words = Words([_encode(t or "") for t in texts], APART)
        self.ids, self.shingles, self.prints = [], [], []
        self.by_length: dict[int, list[int]] = defaultdict(list)
        parts: dict[int, list[np.ndarray]] = defaultdict(list)
        #: Lengths of the items that hold a shingle.
        self.lengths: dict[int, set[int]] = defaultdict(set)
        for i, (a, b) in enumerate(zip(words.bounds, words.bounds[1:])):
            if a == b:
                continue
            hashes, size = words.hashes[a:b], min(SHINGLE, b - a)
            self.by_length[int(b - a)].append(len(self.ids))
            self.ids.append(ids[i])
            self.shingles.append(shingles(hashes))
            self.prints.append(simhash(hashes, np.zeros(1, np.int64), b - a)[0])
            parts[int(size)].append(words.runs(size)[0][a : b - size + 1])
            for shingle in parts[int(size)][-1].tolist():
                self.lengths[shingle].add(int(b - a))
        self.prints = np.array(self.prints, np.uint64)
        #: Sorted shingle hashes by the shingles' size, and a map of their first bits.
        self.known = {size: np.unique(np.concatenate(x)) for size, x in parts.items()}
        self.maps = {}
        for size, hashes in self.known.items():
            self.maps[size] = np.zeros(1 << 22, bool)
            self.maps[size][(hashes >> np.uint64(42)).astype(np.int64)] = True
        cuts = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]
        self.index: dict[int, list[dict[int, list[int]]]] = {}
        for length, members in self.by_length.items():
            tables = [defaultdict(list) for _ in self.blocks]
            for table, (shift, mask) in zip(tables, self.blocks):
                for m in members:
                    table[int(self.prints[m] >> shift & mask)].append(m)
            self.index[length] = tables

    def touched(self, words: Words, size: int) -> Iterator[tuple[int, int]]:
        """(word position, item length) wherever a shingle of an item of that length starts."""
        hashes, whole = words.runs(size)
        near = np.flatnonzero(self.maps[size][(hashes >> np.uint64(42)).astype(np.int64)] & whole)
        known = self.known[size]
        near = near[known[np.minimum(np.searchsorted(known, hashes[near]), len(known) - 1)] == hashes[near]]
        for at, shingle in zip(near.tolist(), hashes[near].tolist()):
            for length in self.lengths[shingle]:
                yield at, length

    def candidates(self, prints: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
        """(window, item) pairs whose fingerprints are within the radius."""
        seen = set()
        for table, (shift, mask) in zip(self.index[length], self.blocks):
            for window, value in enumerate((prints >> shift & mask).tolist()):
                seen.update((window, item) for item in table.get(value, ()))
        if seen:
            pairs = np.array(sorted(seen))
            near = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]]) <= RADIUS
            yield from pairs[near].tolist()


def _leaks_in(words: Words, text: int, touched: dict[int, list[int]], items: Items) -> Iterator[tuple]:
    """(item, first word, words, similarity) of the best window of each leaked item in one text.

    ``touched`` has, for each item length, the words where a shingle of such an item starts.
    """
    low, high = int(words.bounds[text]), int(words.bounds[text + 1])
    best: dict[int, tuple[float, int, int]] = {}
    for length, hits in touched.items():
        # Windows that hold a touched shingle; a text shorter than the item is one window.
        width, size = min(length, high - low), min(SHINGLE, length)
        starts = np.unique(np.add.outer(hits, np.arange(size - width, 1)))
        starts = starts[(starts >= low) & (starts <= high - width)]
        for window, item in items.candidates(simhash(words.hashes, starts, width), length):
            at = int(starts[window])
            alike = similarity(shingles(words.hashes[at : at + width]), items.shingles[item])
            if alike >= SIMILARITY and alike > best.get(item, (0.0,))[0]:
                best[item] = (alike, at - low, width)
    for item, (alike, at, width) in best.items():
        yield items.ids[item], at, width, alike


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): benchmark items that documents contain.

    One row for each document and item, with the most similar window.  ``docs``
    has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  NULL texts and texts without words never match.  Items
    are searched for in portions, each in a pass of its own over the documents.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    portions = items.count() // ITEMS_PER_PASS + 1
    found = None
    for portion in range(portions):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).select("item_id", "text")
        held = rows.toPandas()
        index = docs.sparkSession.sparkContext.broadcast(Items(held["item_id"].tolist(), held["text"].tolist()))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            items = index.value
            for batch in batches:
                ids, out = batch["doc_id"].tolist(), []
                for first, texts in chunks(batch["text"], _encode):
                    words = Words(texts, APART)
                    touched = defaultdict(lambda: defaultdict(list))
                    for size in items.known:
                        for at, length in items.touched(words, size):
                            touched[int(words.texts[at])][length].append(at)
                    for text, hits in touched.items():
                        out += [(ids[first + text], *x) for x in _leaks_in(words, text, hits, items)]
                yield pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        part = docs.select("doc_id", "text").mapInPandas(search, schema)
        found = part if found is None else found.unionAll(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their columns as they are."""
    return docs.join(leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
