"""Mix sources to target weights with a low-discrepancy schedule.

Each source gets a target number of words.  Its documents are shuffled and laid
end to end as a stream of words, cut into blocks of equal size.  Slots of the
schedule follow the golden-ratio sequence mapped through the cumulative targets,
so any stretch of the schedule holds the sources in nearly their final shares.
The k-th slot that falls to a source takes the k-th block of its stream, and the
stream starts again when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.common import draw, running_total, word_count

#: Sources take these weights in turn, in code-point order of their names.
WEIGHTS = (5, 2, 1)
#: The whole mix holds this share of all words.
TOTAL_SHARE = 1.5
#: A source is read at most this many times.
MAX_EPOCHS = 2
#: Words in a block.
BLOCK_WORDS = 1024

#: Fractional part of the golden ratio; its multiples modulo 1 fill the unit interval evenly.
GOLDEN_RATIO = 0.6180339887498949


def source_targets(
    sizes: DataFrame, weights=WEIGHTS, total_share: float = TOTAL_SHARE, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """One row per source: its size, weight and target in words.

    ``sizes`` has ``source`` and ``size``.  Targets follow the weights but stop
    at ``max_epochs`` times the source's size; what a full source cannot take is
    shared by weight among the others.  That is a common level: with sources in
    the order in which they fill up, the first that does not fill sets it.
    """
    everyone = Window.partitionBy(F.lit(0))
    named = everyone.orderBy(F.col("source").asc_nulls_last())
    filling = everyone.orderBy("_fills_at", "source_no")
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(named) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * max_epochs)
        .withColumn("_fills_at", F.col("_cap") / F.col("weight"))
        .withColumn("_spent", F.sum("_cap").over(filling) - F.col("_cap"))
        .withColumn("_weight_left", F.sum("weight").over(everyone) - F.sum("weight").over(filling)
                    + F.col("weight"))
        .withColumn("_level", (F.sum("source_size").over(everyone) * total_share - F.col("_spent"))
                    / F.col("_weight_left"))
        .withColumn("_level", F.min(F.when(F.col("_fills_at") >= F.col("_level"), F.struct("_fills_at", "_level")))
                    .over(everyone)["_level"])
    )
    return ranked.select(
        "source", "source_no", "source_size", "weight",
        F.least(F.col("_cap").cast("double"), F.coalesce("_level", F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def schedule(docs: DataFrame, block_words: int = BLOCK_WORDS, **targets) -> DataFrame:
    """The mix as rows (slot, doc_id, epoch, first_word, n_words) with the source's figures.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Reading the rows by ``slot`` gives the training order.  A document that
    crosses a block's end has a row for each block.  Documents that the mix does
    not take, empty and NULL texts among them, keep one row whose slot is NULL
    and whose ``n_words`` is 0.  Repeated ``doc_id`` rows are separate documents.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sources = source_targets(sizes, **targets).checkpoint()
    numbered = (
        sizes.withColumnRenamed("source", "_source")
        .join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
        .withColumn("_draw", draw(F.col("doc_id")))
        .checkpoint()
    )
    placed = running_total(numbered, "source_no", "_draw", "doc_id", "size", "_at")

    quota = F.round("target").cast("long")
    epochs = F.sequence(F.lit(0), F.greatest(
        F.ceil(quota / F.greatest("source_size", F.lit(1))).cast("int") - 1, F.lit(0)))
    spans = placed.withColumn("epoch", F.explode(epochs)).withColumn(
        "_from", F.col("epoch") * F.col("source_size") + F.col("_at")
    ).withColumn("_to", F.least(F.col("_from") + F.col("size"), quota))
    taken = F.col("_to") > F.col("_from")
    pieces = (
        spans.filter(taken | (F.col("epoch") == 0))
        .withColumn("_block", F.explode_outer(F.when(taken, F.sequence(
            F.expr(f"_from div {block_words}"), F.expr(f"(_to - 1) div {block_words}")))))
        .withColumn("_start", F.greatest("_from", F.col("_block") * block_words))
        .withColumn("n_words", F.when(
            taken, F.least("_to", (F.col("_block") + 1) * block_words) - F.col("_start")).otherwise(0))
        .withColumn("first_word", F.col("_start") - F.col("_from"))
    )
    return (
        pieces.join(_slots(sources, block_words), ["source_no", "_block"], "left")
        # A source that the sequence gave too few slots takes its last blocks at the end.
        .withColumn("slot", F.when(F.col("_block").isNotNull(), F.coalesce("slot", F.lit((1 << 62) - 1))))
        .select("slot", "doc_id", "source", "epoch", "first_word", "n_words", "size", "source_size", "target")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as whole documents: each row of ``docs`` as often as the schedule takes at least half of it.

    ``doc_id`` is unique in ``docs`` and repeats in the result.  Columns are kept
    as they are.  Texts without words are not part of a mix.
    """
    copies = (
        schedule(docs, **options).filter("slot IS NOT NULL").groupBy("doc_id", "epoch")
        .agg(F.sum("n_words").alias("_taken"), F.first("size").alias("_size")).filter("2 * _taken >= _size")
        .groupBy("doc_id").agg(F.count("*").cast("int").alias("_copies"))
    )
    return (
        docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(docs.columns)
    )


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """(source_no, _block, slot): which slot of the schedule takes each block of a source."""
    ends = Window.partitionBy(F.lit(0)).orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sources.select("source_no", "target", F.coalesce(F.sum("target").over(ends), F.lit(0.0)).alias("start"))
        .agg(F.sum("target").alias("total"), F.sort_array(F.collect_list("start")).alias("starts")).first()
    )
    total = starts["total"] or 0.0
    n_slots = int(total // block_words) + 1
    point = (F.col("id") * F.lit(GOLDEN_RATIO)) % 1.0 * total
    starts = F.array(*map(F.lit, starts["starts"])) if starts["starts"] else F.array().cast("array<double>")
    slots = (
        sources.sparkSession.range(n_slots)
        .withColumn("source_no", F.size(F.filter(starts, lambda start: start <= point)) - 1)
        .withColumn("_order", F.col("id") * F.lit((1 << 62) // n_slots))
        .withColumn("_one", F.lit(1))
    )
    return running_total(slots, "source_no", "_order", "id", "_one", "_block").select(
        "source_no", "_block", F.col("id").alias("slot"))
