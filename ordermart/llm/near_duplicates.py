"""Group near-duplicate documents with HyperMinHash sketches.

A document's set holds its distinct word shingles.  For each of many hash
functions the sketch keeps the smallest value, compressed to its count of leading
zeros and ten more bits.  Bands of registers that agree make two documents
candidates.  The share of equal registers, corrected for chance, estimates their
similarity; likely pairs are then confirmed on their full sets.

Equal sets count as one from the start.  In a band, everyone is first compared
with the smallest id.  Only where documents that bands connect are still in
several parts are those outside the largest part compared with all others, in
blocks of bounded size.  So no link between parts is lost, and large groups of
copies cost one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.components import components
from ordermart.llm.spans import Words, chunks, mix

#: Words in a shingle, and the least similarity of linked documents in percent.
SHINGLE = 5
PERCENT = 80
#: Registers in a band, and bands in a sketch.  At a similarity of 0.8, a pair
#: shares no band once in 300,000 times.
BAND = 6
BANDS = 42
#: Leading bits of the remainder that a register keeps.
MANTISSA = 10
#: Two unrelated registers are equal about this often.
CHANCE = 0.7 / (1 << MANTISSA)
#: Estimates may fall short of the wanted similarity by this many standard errors.
ERRORS = 5

#: Documents of one block when the parts of a group are compared, and shingles in one matrix product.
BLOCK_DOCS = 1000
COLUMNS = 4096

_FACTORS = np.random.default_rng(11).integers(1, 1 << 31, BAND * BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the text, sorted hashes of its distinct shingles); fewer words than a shingle are one."""
    for first, portion in chunks(texts, lambda t: t.encode("utf-8", "surrogatepass").lower()):
        words = Words(portion)
        hashes, _ = words.runs(size)
        bounds = words.bounds.tolist()
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if b - a >= size:
                yield first + i, np.unique(hashes[a : b - size + 1])
            else:
                whole = np.uint64(b - a)
                for h in words.hashes[a:b]:
                    whole = mix(np.array([whole ^ h]))[0]
                yield first + i, np.array([whole] if b > a else [], np.uint64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One 16-bit register for each hash function."""
    least = np.full(len(_FACTORS), (1 << 32) - 1, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(least, (short[i : i + 2048, None] * _FACTORS).min(axis=0), out=least)
    # A float's exponent and first digits are the leading zeros and the bits after them.
    return ((np.maximum(least, 1).astype(np.float32).view(np.uint32) >> np.uint32(23 - MANTISSA))
            - np.uint32(127 << MANTISSA)).astype(np.uint16)


def _sketches(docs: DataFrame, shingle: int) -> DataFrame:
    numbers = np.arange(BANDS, dtype=np.uint64)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows = batch["doc_id"].tolist(), []
            for i, hashes in shingle_sets(batch["text"], shingle):
                registers = sketch(hashes)
                keys = numbers
                for r in registers.reshape(BANDS, BAND).T.astype(np.uint64):
                    keys = mix(keys * np.uint64(65537) + r)
                rows.append((ids[i], len(hashes), int(mix(hashes).sum().view(np.int64)),
                             int(mix(~hashes).sum().view(np.int64)), registers.tobytes(),
                             keys.view(np.int64) if len(hashes) else []))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set1", "set2", "registers", "bands"])

    return docs.select("doc_id", "text").mapInPandas(
        build, "doc_id long, n long, set1 long, set2 long, registers binary, bands array<long>")


def _alike(percent: int) -> Column:
    """Whether the estimate from the registers ``x`` and ``y`` leaves a link possible."""
    wanted = percent / 100
    least = wanted - ERRORS * (wanted * (1 - wanted) / len(_FACTORS)) ** 0.5

    @F.pandas_udf("boolean")
    def likely(x: pd.Series, y: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (x, y))
        return pd.Series(((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE) >= least)

    return likely("x", "y")


def _linked(shingle: int, percent: int) -> Column:
    """Whether the full sets of the texts ``x`` and ``y`` are similar enough."""

    @F.pandas_udf("boolean")
    def linked(x: pd.Series, y: pd.Series) -> pd.Series:
        out = []
        for pair in zip(x, y):
            a, b = (s for _, s in shingle_sets(pair, shingle))
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both > 0 and 100 * both >= percent * (len(a) + len(b) - both))
        return pd.Series(out, dtype=bool)

    return linked("x", "y")


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of ``a`` as x and of ``b`` as y."""
    for side, name in (("b", "y"), ("a", "x")):
        pairs = pairs.join(values.select(F.col("doc_id").alias(side), F.col(column).alias(name)), side)
    return pairs


def _across_parts(placed: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between different parts of a group, at least one for each two parts that have any.

    ``placed`` has doc_id, text, group, part, the group's largest part and size.
    A group is dealt into blocks, and each two blocks are compared in a task of
    their own, with all common shingles counted by one matrix product.
    """
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = [s for _, s in shingle_sets(rows["text"], shingle)]
        sizes, part = np.array([len(s) for s in sets]), rows["part"].to_numpy()
        left, block = np.flatnonzero(part != rows["largest"].to_numpy()), rows["block"].to_numpy()
        _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, held = np.repeat(np.arange(len(sets)), sizes), count[number] > 1
        number, owner = np.unique(number[held], return_inverse=True)[1], owner[held]
        order = np.argsort(number, kind="stable")
        number, owner = number[order], owner[order]
        both = np.zeros((len(left), len(sets)), np.float32)
        for first in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
            a, b = np.searchsorted(number, (first, first + COLUMNS))
            holds = np.zeros((len(sets), COLUMNS), np.float32)
            holds[owner[a:b], number[a:b] - first] = 1
            both += holds[left] @ holds.T
        linked = 100 * both >= percent * (sizes[left, None] + sizes - both)
        linked &= (part[left, None] != part) & ((block[left, None] != block) | (key[1] == key[2]))
        x, y = np.nonzero(linked)
        found = pd.DataFrame({"a": rows["doc_id"].to_numpy()[left[x]], "b": rows["doc_id"].to_numpy()[y],
                              "p": part[left[x]], "q": part[y]})
        return found.drop_duplicates(["p", "q"])[["a", "b"]]

    blocks = F.ceil(F.col("size") / BLOCK_DOCS).cast("int")
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return (
        dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .select("group", "low", "high", "doc_id", "part", "largest", "block", "text")
        .groupBy("group", "low", "high").applyInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of each document and whether it stays.

    Two documents are linked if their shingle sets have a Jaccard similarity of at
    least ``percent``.  A group is what links connect; its smallest ``doc_id``
    names it and is kept.  Letters A to Z count as lower case.  Texts without
    words, NULL ones among them, are linked with nothing.  ``docs`` has a unique
    ``doc_id`` and ``text``; other columns are ignored.
    """
    sketches = _sketches(docs, shingle).checkpoint()
    copies = sketches.groupBy("set1", "set2", "n").agg(F.min("doc_id").alias("first"))
    members = (
        sketches.select("doc_id", "n", "set1", "set2").join(copies, ["set1", "set2", "n"])
        .select("doc_id", "n", F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("first"))
        .checkpoint()
    )
    firsts = members.filter("doc_id = first").select("doc_id")
    banded = sketches.join(firsts, "doc_id").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("held")).filter("held > 1")
    heads = (
        banded.join(shared.drop("held"), "band").filter("doc_id != head")
        .groupBy(F.col("head").alias("a"), F.col("doc_id").alias("b")).agg(F.count("*").alias("bands")).checkpoint()
    )
    near = heads.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    registers = sketches.select("doc_id", "registers").join(near, "doc_id", "left_semi")
    texts = docs.select("doc_id", "text").join(near, "doc_id", "left_semi").checkpoint()

    def likely(pairs: DataFrame) -> DataFrame:
        return _with_both(pairs, registers, "registers").filter(_alike(percent)).select("a", "b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _with_both(pairs, texts, "text").filter(_linked(shingle, percent)).select("a", "b").checkpoint()

    def apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
        """The pairs (a, b) that no link connects yet, with the part that each side belongs to."""
        for side in ("a", "b"):
            part = found.select(F.col("id").alias(side), F.col("component").alias(f"part_{side}"))
            pairs = pairs.join(part, side, "left").withColumn(f"part_{side}", F.coalesce(f"part_{side}", side))
        return pairs.filter("part_a != part_b").select("a", "b", "part_a", "part_b")

    # Everyone with the heads of their bands: first the one most bands point to, then those still apart.
    close = heads.join(likely(heads.select("a", "b")), ["a", "b"]).checkpoint()
    best = close.groupBy("b").agg(F.max_by("a", F.struct("bands", "a")).alias("a")).select("a", "b")
    links = confirmed(best)
    found = components(links)
    links = links.unionAll(confirmed(apart(close.join(best, ["a", "b"], "left_anti"), found)))
    found = components(links)

    # Parts that bands connect but links do not form a group: those outside its largest part with all others.
    between = apart(heads.select("a", "b"), found).select(F.col("part_a").alias("a"), F.col("part_b").alias("b"))
    around = components(between.distinct().checkpoint())
    placed = (
        near.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("part"))
        .join(around.select(F.col("id").alias("part"), F.col("component").alias("group")), "part").checkpoint()
    )
    parts = placed.groupBy("group", "part").count().groupBy("group").agg(
        F.max_by("part", F.struct("count", "part")).alias("largest"), F.count("*").alias("parts"),
        F.sum("count").alias("size")).filter("parts > 1 AND size > 2")
    last = _across_parts(placed.join(parts, "group").join(texts, "doc_id"), shingle, percent).checkpoint()
    if not last.isEmpty():
        found = components(links.unionAll(last))

    return members.join(found.withColumnRenamed("id", "first"), "first", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they are."""
    kept = near_duplicates(docs, shingle, percent).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
