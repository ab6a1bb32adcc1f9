"""Remove passages that stood earlier in the corpus, by super-k-mer partitioning.

A window is a run of consecutive words of one document.  Its minimiser is the
short run inside it with the smallest hash.  Neighbouring windows mostly share a
minimiser, so they travel together as one packed string to the minimiser's
bucket.  Equal windows have equal minimisers and meet there.  Sorted by place,
the first window with its words stays, and later ones are marked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.spans import Words, chunks

#: Words in a window.
WINDOW = 20
#: Words in a minimiser.
MINIMISER = 5
#: Bits of the map that tells which minimisers may occur twice (32 MB).
MAP_BITS = 28
#: Bits of the map that one group puts together.
PART_BITS = 20
#: Bits that number the words hashed together.
PLACE_BITS = 28
#: Packed strings that a task remembers in order to send each only once.
REMEMBERED = 200_000


def _groups(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, past the last, minimiser hash) of each run of windows with one minimiser."""
    inner = window - MINIMISER + 1
    hashes, _ = words.runs(MINIMISER)
    count = len(words.hashes) - window + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    # The place in the low bits makes the leftmost of equal hashes the smallest.  The smallest of
    # ``inner`` neighbours comes from those of shorter stretches, doubling each time.
    place = np.uint64((1 << PLACE_BITS) - 1)
    least, length = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
    while length < inner:
        step = min(length, inner - length)
        least = np.minimum(least[: len(least) - step], least[step:])
        length += step
    at = (least[:count] & place).astype(np.int64)
    whole = words.texts[:count] == words.texts[window - 1 :]
    new = np.concatenate(([True], (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])
                          | (words.texts[1:count] != words.texts[: count - 1])))
    first = np.flatnonzero(new)
    past = np.append(first[1:], count)
    held = whole[first]
    return first[held], past[held], hashes[at[first[held]]]


def _repeated_minimisers(docs: DataFrame, window: int) -> np.ndarray:
    """A bit map of minimiser hashes: the bit of each that occurs more than once is set.

    The map has a fixed size.  A bit that is set for nothing costs a needless
    look at a window, never a wrong result.
    """
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, texts in chunks(batch["text"]):
                yield pd.DataFrame({"bit": (_groups(Words(texts), window)[2] >> np.uint64(64 - MAP_BITS)).astype(np.int32)})

    def pack(key: tuple, bits: pd.DataFrame) -> pd.DataFrame:
        row = np.zeros(1 << PART_BITS, bool)
        row[bits["bit"].to_numpy() & ((1 << PART_BITS) - 1)] = True
        return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(row, bitorder="little").tobytes()]})

    parts = (
        docs.select("text").mapInPandas(seen, "bit int").groupBy("bit").count().filter("count > 1")
        .groupBy(F.shiftright("bit", PART_BITS).alias("part")).applyInPandas(pack, "part int, bits binary").collect()
    )
    found = np.zeros((1 << MAP_BITS - PART_BITS, (1 << PART_BITS) // 8), np.uint8)
    for r in parts:
        found[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return found.reshape(-1)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, first, past): word ranges covered by windows whose words also start earlier.

    Earlier means a smaller ``doc_id``, or the same and a smaller position.  The
    ranges of one document can overlap.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_minimisers(docs, window))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent: dict[bytes, tuple[int, int]] = {}
        for batch in batches:
            ids = batch["doc_id"].to_numpy(np.int64)
            for first_text, texts in chunks(batch["text"]):
                words = Words(texts)
                first, past, least = _groups(words, window)
                bit = (least >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                held = (repeated.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                first, past, least = first[held], past[held], least[held]
                text = words.texts[first]
                docs_, at = ids[first_text + text], first - words.bounds[text]
                begin, end = words.starts[first], words.ends[past + window - 2]
                packed = []
                for a, b, place in zip(begin.tolist(), end.tolist(), zip(docs_.tolist(), at.tolist())):
                    string = b" ".join(words.data[a:b].split())
                    # A string that this task has sent from an earlier place is repeated throughout.
                    if sent.get(string, place) < place:
                        string = None
                    elif len(sent) < REMEMBERED:
                        sent[string] = place
                    packed.append(string)
                yield pd.DataFrame({"bucket": least.view(np.int64), "doc_id": docs_, "at": at,
                                    "windows": past - first, "packed": packed})

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, seen, held = None, set(), None
        for batch in batches:
            out = []
            for key, doc, at, windows, packed in zip(*(batch[c].tolist() for c in batch)):
                if packed is None:
                    out.append((doc, at, at + windows + window - 1))
                    continue
                if key != bucket:
                    bucket, seen, held = key, set(), packed
                    continue
                if held is not None:  # most buckets hold one string, whose windows all differ
                    seen.update(_windows(held, window))
                    held = None
                for i, w in enumerate(_windows(packed, window), at):
                    if w not in seen:
                        seen.add(w)
                    elif out and out[-1][0] == doc and out[-1][1] <= i <= out[-1][2]:
                        out[-1] = (doc, out[-1][1], max(out[-1][2], i + window))
                    else:
                        out.append((doc, i, i + window))
            yield pd.DataFrame(out, columns=["doc_id", "first", "past"])

    strings = docs.select("doc_id", "text").mapInPandas(
        split, "bucket long, doc_id long, at long, windows long, packed binary")
    # Whole repeats carry no string and need no bucket: they are dealt out by document.
    return (
        strings.repartition(F.when(F.col("packed").isNull(), F.col("doc_id")).otherwise(F.col("bucket")))
        .sortWithinPartitions("bucket", "doc_id", "at")
        .mapInPandas(mark, "doc_id long, first long, past long")
    )


def _windows(packed: bytes, window: int) -> list[bytes]:
    """All runs of ``window`` words of a packed string."""
    ends = np.flatnonzero(np.frombuffer(packed, np.uint8) == 0x20).tolist()
    return [packed[a:b] for a, b in zip([0, *(e + 1 for e in ends)], [*ends, len(packed)][window - 1 :])]


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``text`` rid of repeated passages, and ``n_words`` and ``n_removed``.

    A word goes if a window that covers it also starts earlier in the corpus;
    windows are judged on the texts as given.  The words that stay are joined by
    one space.  A NULL text has no words and becomes the empty text.  ``doc_id``
    is a unique whole number.  Every other column is kept as it is, except that
    ``n_words`` and ``n_removed`` are replaced.
    """
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(
        F.collect_list(F.array("first", "past")).alias("_spans"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def rewrite(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            n = len(words)
            if own is not None:
                gone = np.zeros(n + 1, np.int64)
                for first, past in own:
                    gone[first] += 1
                    gone[past] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
            out.append((b" ".join(words).decode("utf-8", "surrogatepass"), n, n - len(words)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return (
        docs.join(spans, "doc_id", "left").withColumn("_found", rewrite("text", "_spans"))
        .withColumns({c: F.col(f"_found.{c}") for c in ("text", "n_words", "n_removed")})
        .drop("_found", "_spans")
    )
