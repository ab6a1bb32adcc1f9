"""Group documents whose SimHash fingerprints differ in two bits or fewer.

Two fingerprints are that close exactly if some value is at most one bit away from
both.  So each distinct fingerprint is sent to all such values: itself, and itself
with one bit turned.  Fingerprints that meet at a value are linked to the least
among them.  At most 65 can meet there, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components

#: Words in a shingle, and the seed of its hash.
SHINGLE = 3
SEED = 42
#: Bits in a fingerprint, and in how many linked ones may differ.
BITS = 64
RADIUS = 2
#: Shingles of a text that are counted at once.
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, each as often as it occurs; 0 without words.

    Letters A to Z count as lower case.  A text of fewer words than a shingle is one
    shingle.  A bit is set if more than half of the hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths)
    starts, ends = ends - lengths, ends - 1
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            starts[i : i + BLOCK].tolist(), ends[i : i + BLOCK].tolist())), np.uint64)
        # Sixteen-bit sums are enough for a block, and quick.
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint): the SimHash of every whole text as a signed 64-bit number."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found})

    return docs.select("doc_id", "text").mapInPandas(build, "doc_id long, fingerprint long")


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``RADIUS`` bits of each other.

    ``prints`` has distinct values in ``fingerprint``.
    """
    value = F.col("fingerprint")
    near = F.concat(F.array(value), F.transform(
        F.sequence(F.lit(0), F.lit(BITS - 1)), lambda bit: value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))))
    met = prints.select("fingerprint", F.explode(near).alias("value")).groupBy("value").agg(
        F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1)
    pairs = met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a != b")
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS).distinct()


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint, component_id): the group of each document that links of near fingerprints connect.

    The smallest ``doc_id`` of a group names it.  NULL and empty texts have the
    fingerprint 0 and are linked like any other.  ``docs`` has a unique ``doc_id``
    and ``text``; other columns are ignored.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    links = near_fingerprints(firsts)
    for side in ("a", "b"):
        links = links.join(firsts.select(F.col("fingerprint").alias(side), F.col("first").alias(f"doc_{side}")), side)
    found = components(links.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).checkpoint())
    groups = firsts.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
