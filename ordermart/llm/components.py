"""Connected components of a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import draw

#: Links that one task can connect in about 150 MB of memory.
TASK_LINKS = 500_000


def components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(id, component): the smallest id that each linked id can reach.

    ``links`` has the long columns ``a`` and ``b``; pass a stored table.  While there are
    more than ``task_links`` links, a round merges each id with the neighbour, or itself,
    that draws the lowest number.  New draws each time leave a fraction of the ids
    whatever the shape of the graph, long chains included.  One task connects the
    links that are left, and the rounds are then followed backwards.
    """
    rounds = []
    while links.count() > task_links:
        ends = links.select(F.inline(F.array(*[
            F.struct(F.col(x).alias("id"), F.col(y).alias("near")) for x, y in ("ab", "ba", "aa", "bb")])))
        drawn = F.struct(draw("near", F.lit(len(rounds))), "near")
        hubs = ends.groupBy("id").agg(F.min_by("near", drawn).alias("hub")).checkpoint()
        merged = hubs.join(hubs.groupBy("hub").agg(F.min("id").alias("component")), "hub").select(
            "id", "component").checkpoint()
        for side in "ab":
            links = links.join(merged.withColumnRenamed("id", side), side).drop(side).withColumnRenamed("component", side)
        links = links.filter("a != b").select("a", "b").distinct().checkpoint()
        rounds.append(merged)
    found = links.select("a", "b").coalesce(1).mapInPandas(_connect, "id long, component long").checkpoint()
    for merged in reversed(rounds):
        onward = found.select(F.col("id").alias("component"), F.col("component").alias("smallest"))
        found = merged.join(onward, "component", "left").select(
            "id", F.coalesce("smallest", "component").alias("component")).checkpoint()
    return found


def _connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent: dict[int, int] = {}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    yield pd.DataFrame({"id": list(parent), "component": [root(i) for i in parent]}, dtype="int64")
