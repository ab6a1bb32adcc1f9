"""Balanced label propagation: put linked documents into one shard, with even shard sizes.

Documents with equal text are linked.  Every document starts with a drawn shard
as its label, and a group of linked documents asks for the shard that most of its
members have.  The few large groups are placed first.  Joins then bring the
others to their shards as far as there is room.  Those left over are laid end to
end along the room that remains, and the few that reach past a shard's room look
for other room.  Only a group that no shard has room for is split, over as few
shards as hold it.  Unlinked documents fill what is left, so that the counts of
any two shards differ by one at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ordermart.llm.common import draw, running_total

#: A group is large if it holds more than this part of a shard's documents.
LARGE_PART = 1 / 64


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``slot`` numbers a shard's documents from 0 without gaps.  ``size`` is the
    text's UTF-8 bytes plus 1.  ``docs`` has ``doc_id`` and ``text``; a NULL text
    counts as empty, and rows that repeat a ``doc_id`` are documents of their own.
    Other columns are ignored.  A group that no shard has room for is split.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("_group"),
        draw(F.col("doc_id")).alias("_draw"),
        F.lit(1).alias("_one"),
    ).checkpoint()
    n = base.count()
    quotas = [n // shards + (s < n % shards) for s in range(shards)]
    agreed, split, room = _propagate(base, quotas)
    # The labels after the shards are the split groups, and the last one is the unlinked documents.
    labelled = (
        base.join(agreed, "_group", "left")
        .withColumn("_label", F.coalesce("_label", F.lit(shards + len(split))))
        .select("doc_id", "size", "text_crc32", "_draw", "_one", "_label").checkpoint()
    )
    whole = [quotas[s] - room[s] - sum(n for parts in split for t, n in parts if t == s) for s in range(shards)]
    stretches = [[(s, whole[s])] for s in range(shards)] + split + [list(enumerate(room))]

    # All labels' documents in one line are cut into stretches that each fill the next slots of a shard.
    labels, starts, owners, shifts, at, filled = [], [], [], [], 0, [0] * shards
    for parts in stretches:
        labels.append(at)
        for s, count in parts:
            starts.append(at)
            owners.append(s)
            shifts.append(filled[s] - at)
            at, filled[s] = at + count, filled[s] + count
    return (
        running_total(labelled, "_label", "_draw", "doc_id", "_one", "_rank")
        .withColumn("_place", F.col("_rank") + _entry(labels, F.col("_label")))
        .withColumn("_stretch", _interval(F.col("_place"), starts))
        .select("doc_id", "size", "text_crc32", _entry(owners, F.col("_stretch")).cast("int").alias("shard"),
                (F.col("_place") + _entry(shifts, F.col("_stretch"))).alias("slot"))
    )


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``; a ``doc_id`` may repeat, as it does in a mix."""
    def numbered(rows: DataFrame, crc: Column) -> DataFrame:
        copies = Window.partitionBy("doc_id").orderBy("_crc")
        return rows.withColumn("_crc", crc).withColumn("_copy", F.row_number().over(copies)).drop("_crc")

    docs = docs.drop("shard", "slot")
    places = balanced_shards(docs, shards).select("doc_id", "text_crc32", "shard", "slot").checkpoint()
    return (
        numbered(docs, F.crc32(F.coalesce("text", F.lit(""))))
        .join(numbered(places, F.col("text_crc32")).drop("text_crc32"), ["doc_id", "_copy"])
        .select(*docs.columns, "shard", "slot")
    )


def _propagate(base: DataFrame, quotas: list[int]) -> tuple[DataFrame, list[list[tuple[int, int]]], list[int]]:
    """Place every group of linked documents: (_group, _label), the split groups and the room left.

    A label is the group's shard or, from ``len(quotas)`` on, stands for a split
    group, which has a list of (shard, documents).
    """
    shards, room = len(quotas), list(quotas)
    votes = base.groupBy("_group", (F.col("_draw") % shards).cast("int").alias("_label")).count()
    groups = (
        votes.groupBy("_group").agg(
            F.sum("count").alias("_size"),
            F.max_by("_label", F.struct("count", F.xxhash64("_group", "_label"))).alias("_label"))
        .filter("_size > 1").withColumn("_draw", draw(F.col("_group"))).checkpoint()
    )
    large = F.col("_size") > max(quotas) * LARGE_PART
    packed = _pack(groups.filter(large).collect(), room)

    asked = running_total(groups.filter(~large), "_label", "_draw", "_group", "_size", "_before")
    asked = asked.withColumn("_fits", F.col("_before") + F.col("_size") <= _entry(room, F.col("_label"))).checkpoint()
    _take(asked, room)

    starts = [sum(room[:s]) for s in range(shards)]
    rest = asked.filter("NOT _fits").select("_group", "_size", "_draw", F.lit(0).alias("_line"))
    laid = (
        running_total(rest, "_line", "_draw", "_group", "_size", "_before")
        .withColumn("_label", _interval(F.col("_before"), starts))
        .withColumn("_fits", _interval(F.col("_before") + F.col("_size") - 1, starts) == F.col("_label")).checkpoint()
    )
    _take(laid, room)
    packed += _pack(laid.filter("NOT _fits").collect(), room)

    split = [parts for _, parts in packed if len(parts) > 1]
    later = iter(range(shards, shards + len(split)))
    rows = [(group, parts[0][0] if len(parts) == 1 else next(later)) for group, parts in packed]
    agreed = [found.filter("_fits").select("_group", "_label") for found in (asked, laid)]
    agreed.append(base.sparkSession.createDataFrame(rows, "_group binary, _label int"))
    return reduce(DataFrame.unionAll, agreed), split, room


def _take(groups: DataFrame, room: list[int]) -> None:
    """Take the room of the groups that fit."""
    for r in groups.filter("_fits").groupBy("_label").agg(F.sum("_size").alias("n")).collect():
        room[r["_label"]] -= r["n"]


def _pack(groups: list[Row], room: list[int]) -> list[tuple[bytearray, list[tuple[int, int]]]]:
    """Take room for all of these groups, the largest first: each with its (shard, documents).

    A group goes to the shard it asks for or else to the fullest one that has room
    for it.  If none has, it fills the emptiest shard and the rest looks on.
    """
    packed = []
    for g in sorted(groups, key=lambda g: (-g["_size"], g["_group"])):
        left, parts = g["_size"], []
        while left:
            fitting = [s for s, free in enumerate(room) if free >= left]
            if fitting:
                shard = g["_label"] if g["_label"] in fitting else min(fitting, key=room.__getitem__)
            else:
                shard = max(range(len(room)), key=room.__getitem__)
            count = min(left, room[shard])
            parts.append((shard, count))
            room[shard] -= count
            left -= count
        packed.append((g["_group"], parts))
    return packed


def _entry(values: list[int], at: Column) -> Column:
    """The entry of ``values`` at this place."""
    return F.get(F.array(*[F.lit(v).cast("long") for v in values]), at)


def _interval(at: Column, starts: list[int]) -> Column:
    """The last stretch that starts at or before ``at``; empty stretches are passed over."""
    bounds = F.array(*[F.lit(v).cast("long") for v in starts])
    return F.size(F.filter(bounds, lambda s: s <= at)) - 1
