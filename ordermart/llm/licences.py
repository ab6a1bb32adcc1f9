"""Find licences by the digest of their canonical text, in built-in expressions only.

Texts are made canonical: lower case, without punctuation and copyright lines,
and with one spelling for words that have several.  A document that is a licence,
or a line that is a licence's notice, then has exactly the digest of the known
text, and a hash join finds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.licence_texts import catalogue

#: Up to this many known digests are sent to every task; more are joined by a shuffle.
BROADCAST_DIGESTS = 100_000

#: Spellings that count as the same, after case and punctuation are gone.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "share alike": "sharealike",
    "copyright owner": "copyright holder",
    "favour": "favor",
}
#: A line that states an owner, or a licence's title, says nothing about its terms.  After the word
#: "copyright" an owner has a year, a sign or a capitalised name; else a wrapped sentence goes on there.
OWNER_LINE = (
    r"^\W*((?i:copyright)\b(?=\W*(\d|(?i:\(c\))|©|[<\[{]|\p{Lu}\p{Ll}))"
    r"|(?i:\(c\)|©|all rights reserved\W*$|(?!.*\bunder\b)[\w -]{1,30} licen[sc]e( \([\w -]+\))?\W*$))"
)


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line of a text that has one."""
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(OWNER_LINE))

    def canonical(line: Column) -> Column:
        line = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
        for known, usual in SPELLINGS.items():
            line = F.replace(line, F.lit(known), F.lit(usual))
        return line

    return F.array_remove(F.transform(lines, canonical), "")


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def licence_files(spark, folder: str) -> DataFrame:
    """(licence, text) of a folder of whole licence texts, each file named like ``Apache-2.0.txt``."""
    files = spark.read.text(folder, wholetext=True)
    return files.select(F.regexp_replace("_metadata.file_name", r"\.(txt|md)$", "").alias("licence"),
                        F.col("value").alias("text"))


def known_licences(spark, texts: list[tuple[str, str]] | None = None, more: DataFrame | None = None) -> DataFrame:
    """(digest, licence) of a list of (licence, text); by default that of :mod:`licence_texts`.

    ``more`` is a table of further ones with ``licence`` and ``text``, such as :func:`licence_files`.
    """
    rows = spark.createDataFrame(texts or catalogue(), "licence string, text string")
    if more is not None:
        rows = rows.unionByName(more.select("licence", "text"))
    whole = F.array_join(canonical_lines(F.col("text")), " ")
    return rows.select(digest(whole).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, line, licence): documents that are a known licence, and lines that are a known notice.

    ``line`` numbers the lines that have a canonical form from 0; it is NULL where
    the whole text matched.  A text of one line is reported as a whole.  NULL and
    empty texts match nothing.  ``docs`` has ``doc_id`` and ``text``; other columns
    are ignored, and repeated rows are reported each.
    """
    found = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(F.lit(None).cast("int").alias("line"), digest(F.array_join("lines", " ")).alias("digest"))
    each = F.when(F.size("lines") > 1, F.transform(
        "lines", lambda text, i: F.struct(i.alias("line"), digest(text).alias("digest")))).otherwise(F.array())
    return (
        found.filter(F.size("lines") > 0)
        .select("doc_id", F.explode(F.concat(F.array(whole), each)).alias("at"))
        .select("doc_id", "at.line", "at.digest")
        .join(F.broadcast(known) if known.count() <= BROADCAST_DIGESTS else known, "digest").select("doc_id", "line", "licence")
    )
