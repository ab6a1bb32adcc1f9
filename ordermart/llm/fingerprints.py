"""Document fingerprints from closed syncmers, in built-in expressions only.

A text's k-mers are runs of four words, and their inner substrings are runs of
two.  A k-mer is an anchor if its smallest inner substring, by hash, is the first
or the last.  That depends on the k-mer alone, so an edit elsewhere in the text
neither adds nor removes anchors, and equal passages have equal anchors.  The
fingerprint keeps the anchors with the smallest hashes and their word positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors that a fingerprint keeps.
ANCHORS = 64
#: An anchor is a number: its hash above, its word position in the lowest bits.
POSITION_BITS = 23
#: Ranges of ids that are put in order on their own.
RANGES = 1024

WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column, keep: int = ANCHORS) -> Column:
    """The ``keep`` smallest anchors of a text, ascending; those of NULL are those of the empty text.

    A text without a k-mer of its own has its words as anchors.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")

    def anchor(content: Column, position: Column) -> Column:
        last = F.lit((1 << POSITION_BITS) - 1)
        high = F.shiftleft(F.shiftrightunsigned(content, POSITION_BITS + 1), POSITION_BITS)
        return high.bitwiseOR(F.least(position, last).cast("long"))

    def closed(inner: Column) -> Column:
        found = F.transform(inner, lambda first, i: F.when(
            F.get(inner, i + 2).isNotNull() & (F.least(first, F.get(inner, i + 2)) <= F.get(inner, i + 1)),
            anchor(F.xxhash64(first, F.get(inner, i + 2)), i)))
        return F.array_compact(found)

    def of_words(hashes: Column) -> Column:
        # The last inner substring has no second word and is NULL.
        inner = F.zip_with(hashes, F.slice(hashes, F.lit(2), F.size(hashes)),
                           lambda a, b: a.bitwiseXOR(F.shiftleft(b, 1)))
        return let(let(inner, closed), lambda found: F.when(F.size(found) > 0, found).otherwise(
            F.transform(hashes, anchor)))

    return F.slice(F.sort_array(let(F.transform(words, lambda w: F.xxhash64(w)), of_words)), 1, keep)


def as_text(found: Column) -> Column:
    """Anchors as one string of 16 hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.hex(a), 16, "0")), "")


def likeness(a: Column, b: Column, keep: int = ANCHORS) -> Column:
    """Estimated share of anchors that two texts have in common, from 0 to 1, wherever they stand.

    The smallest anchors of both texts together are an even sample of all their
    anchors.  Twice the common ones are set against those of each text, so a text
    whose second half was replaced scores about a half.  Two texts without
    anchors are alike.
    """
    def contents(found: Column) -> Column:
        return F.array_distinct(F.transform(found, lambda x: F.shiftright(x, POSITION_BITS)))

    def compare(pair: Column) -> Column:
        sample = F.slice(F.sort_array(F.array_union(pair["a"], pair["b"])), 1, keep)
        return let(F.struct(F.size(sample).alias("all"),
                            F.size(F.array_intersect(F.array_intersect(pair["a"], pair["b"]), sample)).alias("both")),
                   lambda n: F.when(n["all"] == 0, 1.0).otherwise(2 * n["both"] / (n["all"] + n["both"])))

    return let(F.struct(contents(a).alias("a"), contents(b).alias("b")), compare)


def common_start(a: Column, b: Column) -> Column:
    """Word position of the last anchor that stands at the same place in both texts; NULL without one."""
    return F.array_max(F.transform(
        F.array_intersect(a, b), lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)))).cast("int")


def with_next(docs: DataFrame, columns: list[str], ranges: int = RANGES) -> DataFrame:
    """Add ``next_<column>`` of the document with the next higher ``doc_id``; after the last comes the first.

    Ids are cut into ranges that start at real ids, so that each range is put in
    order in a task of its own.  The document that starts a range also goes to the
    range before it, as the follower of that range's last document.
    """
    fractions = [i / ranges for i in range(1, ranges)]
    cut = docs.agg(F.min("doc_id").alias("first"), F.percentile_approx("doc_id", fractions).alias("starts")).first()
    starts = sorted({s for s in cut["starts"] or [] if s > cut["first"]})
    bounds = F.array(*[F.lit(s).cast("long") for s in starts]) if starts else F.array().cast("array<long>")
    own = F.size(F.filter(bounds, lambda s: s <= F.col("doc_id")))
    last = len(starts)
    copies = F.when(F.col("doc_id") == F.lit(cut["first"]), F.array(F.struct(F.lit(0), F.lit(False)),
                                                                  F.struct(F.lit(last), F.lit(True))))
    copies = copies.when(F.array_contains(bounds, F.col("doc_id")),
                         F.array(F.struct(own, F.lit(False)), F.struct(own - 1, F.lit(True))))
    copies = copies.otherwise(F.array(F.struct(own, F.lit(False)))).cast("array<struct<range:int,guest:boolean>>")
    order = Window.partitionBy("_at.range").orderBy("_at.guest", "doc_id")
    return (
        docs.withColumn("_at", F.explode(copies))
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .filter("NOT _at.guest").drop("_at")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edit of it: a check of how they follow changes.

    The edit replaces the last half of the code points by as many from the start
    of the next document.  ``docs`` has a unique ``doc_id`` and ``text``; a NULL
    text is an empty one, and other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = with_next(texts.withColumn("found", anchors(F.col("text"))), ["text", "found"])
    n = F.char_length("text")
    edited = F.concat(F.left(F.col("text"), n - F.floor(n / 2)), F.left(F.col("next_text"), F.floor(n / 2)))
    return (
        texts.select("doc_id", n.cast("long").alias("n_chars"), "found", "next_found", edited.alias("edited"))
        .withColumn("edited_found", anchors(F.col("edited")))
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            as_text(F.col("found")).alias("fingerprint"), as_text(F.col("edited_found")).alias("edited_fingerprint"),
            likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
            likeness(F.col("found"), F.col("next_found")).alias("near_next"),
            common_start(F.col("found"), F.col("edited_found")).alias("same_until"),
        )
    )
