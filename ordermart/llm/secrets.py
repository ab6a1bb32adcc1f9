"""Find leaked secrets and sort out false alarms with a random forest, without Python on the way.

Every run of characters that secrets are made of is a candidate, wherever it
stands in a word.  A forest trained on labelled findings judges each by its
length, its digits, how often the kind of character changes, how much of it
dictionary words cover, whether it looks like a path, and the words around it.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.common import draw

#: A candidate, with the padding that ends an encoded value.
VALUE = r"[A-Za-z0-9+/_.~-]+(?:={1,2}(?![A-Za-z0-9+/_.~=-]))?"
#: Words, or candidates of the same word, that count as standing before a candidate.
NEAR = 3
#: Labelled findings that the forest is trained on, at most.
SAMPLE_FINDINGS = 20_000

#: Parts of identifiers, paths and placeholders that people write.
DICTIONARY = (
    "about", "access", "account", "admin", "archive", "article", "asset", "author", "backup", "blog", "build",
    "cache", "client", "cloud", "code", "comment", "common", "config", "content", "core", "data", "default",
    "demo", "detail", "docs", "document", "download", "dummy", "example", "feature", "file", "font", "forum",
    "help", "home", "html", "http", "image", "index", "info", "item", "latest", "library", "list", "local",
    "login", "mail", "main", "media", "model", "module", "name", "news", "page", "photo", "post", "product",
    "profile", "project", "public", "release", "report", "sample", "script", "search", "server", "service",
    "session", "share", "site", "source", "static", "story", "style", "support", "table", "team", "template",
    "test", "theme", "thread", "topic", "update", "upload", "user", "version", "video", "view", "wiki", "your",
)
#: Words near a secret, and words near numbers and digests that are none.
SECRET_WORDS = r"(?i)(token|secret|passw|pwd|credential|auth|bearer|api.?key|access.?key|private.?key)"
HARMLESS_WORDS = r"(?i)(commit|sha\d*|md5|checksum|digest|revision|uuid|card|phone|isbn|order|invoice|etag)"

#: Every match of SECRET_WORDS holds one of these, so no word of a text without them stands near a secret word.
SECRET_HINT = r"(?i)token|secret|passw|pwd|credential|auth|bearer|key"
#: Word hashes that are sent to every executor at most (24 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000


def _share(value: Column, kind: str) -> Column:
    """Share of the characters that are of this kind."""
    return F.regexp_count(value, F.lit(kind)) / F.char_length(value)


def value_features() -> dict[str, Column]:
    """What the forest sees of a finding's ``value`` itself."""
    return {
        "length": F.char_length("value").cast("double"),
        "digits": _share(F.col("value"), "[0-9]"),
        "capitals": _share(F.col("value"), "[A-Z]"),
        "marks": _share(F.col("value"), "[^A-Za-z0-9]"),
        "hexadecimal": F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "transitions": _share(F.col("value"), "(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "dictionary": 1 - F.char_length(F.regexp_replace(F.lower("value"), "|".join(DICTIONARY), ""))
        / F.char_length("value"),
        "path": F.regexp_count("value", F.lit(r"[/.][A-Za-z0-9_-]+")).cast("double"),
    }


def context_features() -> dict[str, Column]:
    """What the forest sees of the words around a finding, from ``before`` and ``after``."""
    around = F.concat_ws(" ", "before", "after")
    return {
        "near_secret": around.rlike(SECRET_WORDS).cast("double"),
        "near_harmless": around.rlike(HARMLESS_WORDS).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\W*$").cast("double"),
    }


def findings(docs: DataFrame) -> DataFrame:
    """(doc_id, word, value, before, after): every candidate with what stands before and after it.

    ``word`` is the place of the candidate's word in the text, from 0; a word can
    hold several.  ``before`` has the three candidates before it in its word, and
    the three words before that one if there are fewer.  ``after`` is the next
    candidate of the word, or the next word.  NULL and empty texts have none.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and repeated
    rows are searched each.
    """
    def moved(places: int) -> Column:
        """The words, each ``places`` later in the array."""
        return F.concat(F.array_repeat(F.lit(None).cast("string"), places), "words").alias(f"before{places}")

    earlier = range(NEAR, 0, -1)
    words = (
        docs.select("doc_id", _words().alias("words"))
        .select("doc_id", *[moved(k) for k in earlier], F.col("words").alias("text"),
                F.slice("words", F.lit(2), F.size("words")).alias("next"))
        .select("doc_id",
                F.posexplode(F.arrays_zip(*[f"before{k}" for k in earlier], "text", "next")).alias("word", "at"))
        .filter("at.text IS NOT NULL")
    )
    near = [F.coalesce(part, F.lit("")) for k in earlier
            for part in (F.get("values", F.col("i") - k), F.get("gaps", F.col("i") - k + 1))]
    return (
        words.select("doc_id", "word", "at.next", _values("at.text").alias("values"),
                     F.split("at.text", VALUE).alias("gaps"), F.concat_ws(" ", *[f"at.before{k}" for k in earlier]).alias("words_before"))
        .select("*", F.posexplode("values").alias("i", "value"))
        .select("doc_id", "word", "value",
                F.concat_ws(" ", F.when(F.col("i") < NEAR, F.col("words_before")), F.concat(*near)).alias("before"),
                F.coalesce(F.get("values", F.col("i") + 1), "next", F.lit("")).alias("after"))
    )


def train(labelled: DataFrame, sample: int = SAMPLE_FINDINGS) -> PipelineModel:
    """A forest for findings with a ``secret`` column of 1 or 0, from ``sample`` of them at most."""
    chosen = labelled.orderBy(draw("value", "before"), "value").limit(sample)
    features = value_features() | context_features()
    forest = RandomForestClassifier(featuresCol="_features", labelCol="secret", numTrees=40, maxDepth=8, seed=5)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    # The forest reads its sample once for each level of its trees.
    return Pipeline(stages=[assembler, forest]).fit(chosen.select("secret", *_filled(features)).checkpoint())


def judge(found: DataFrame, model: PipelineModel) -> DataFrame:
    """``found`` with ``score``, the forest's share of votes for a secret, and ``secret``, whether it is more than half."""
    return _voted(found.select("*", *_filled(value_features() | context_features())), model).select(
        *found.columns, "score", "secret")


def leaked(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """The findings of ``docs`` that the forest takes for secrets, with their score.

    The same as judging all :func:`findings`, but first each different word of all
    documents is judged once, in all surroundings that it can have.  Only texts
    with a word that can hold a secret are then judged by their real surroundings.
    """
    hinted = docs.select("doc_id", F.col("text").rlike(SECRET_HINT).cast("double").alias("hinted"), _words().alias("words"))
    places = hinted.select("doc_id", "hinted", F.explode("words").alias("word"))
    surroundings = F.array(*[
        F.struct(*[F.lit(float(flag)).alias(name) for name, flag in zip(context_features(), flags)])
        for flags in product((0, 1), repeat=len(context_features()))])
    different = places.groupBy("word").agg(F.max("hinted").alias("hinted"))
    kinds = (
        different.select("word", "hinted", F.explode(_values("word")).alias("value"))
        .select("word", "hinted", "value", *_filled(value_features()))
        .select("*", F.inline(surroundings)).filter("near_secret <= hinted")
    )
    able = _voted(kinds, model).filter("secret").groupBy(
        F.xxhash64("word").alias("word_key"), F.xxhash64("value").alias("value_key")).agg(
        F.min("near_secret").alias("needs")).checkpoint()
    if able.count() <= BROADCAST_KEYS:
        able = F.broadcast(able)
    holds = (F.xxhash64("word") == F.col("word_key")) & (F.col("hinted") >= F.col("needs"))
    held = places.join(able, holds, "left_semi").select(F.col("doc_id").alias("holder")).distinct().checkpoint()
    holders = docs.select("doc_id", "text").join(held, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    found = findings(holders).join(able, F.xxhash64("value") == F.col("value_key"), "left_semi")
    return judge(found, model).filter("secret")


def _words() -> Column:
    return F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")


def _values(word: str) -> Column:
    return F.regexp_extract_all(word, F.lit(VALUE), F.lit(0))


def _filled(features: dict[str, Column]) -> list[Column]:
    return [F.coalesce(value, F.lit(0.0)).alias(name) for name, value in features.items()]


def _voted(rows: DataFrame, model: PipelineModel) -> DataFrame:
    score = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(rows).withColumn("score", score).withColumn("secret", F.col("score") > 0.5)
