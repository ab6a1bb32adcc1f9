"""Find text that was probably mistyped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.cleaning import trimmed


def _one_edit_keys(name: Column) -> Column:
    """Hashes of a name and of all it becomes by losing a character.

    Two names that are one edit apart have a key in common: the shorter is the
    longer without a character, or both are equal without the replaced one.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.xxhash64(
        F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def city_spelling_variants(raw_customers: DataFrame) -> DataFrame:
    """Pairs of city names in one state that are one character apart, the rarer one first.

    Only names that share a key of ``_one_edit_keys`` are compared, and customers
    are counted per name before that, so the work follows the number of names.
    """
    state, city = F.upper(trimmed("customer_state")), F.lower(trimmed("customer_city"))
    names = (
        raw_customers.select(trimmed("customer_id").alias("customer_id"), state.alias("customer_state"), city.alias("city"))
        .where("customer_state != '' AND city != ''").distinct()
        .groupBy("customer_state", "city").agg(F.count("customer_id").alias("customers"))
    )
    keyed = names.select("customer_state", F.explode(_one_edit_keys(F.col("city"))).alias("key"),
                         F.struct("customers", "city").alias("name"))
    a, b = (keyed.withColumnRenamed("name", n) for n in ("a", "b"))
    pairs = a.join(b, ["customer_state", "key"]).where(
        (F.col("a.city") < F.col("b.city")) & (F.levenshtein("a.city", "b.city", 1) == 1)
    ).select("customer_state", "a", "b").distinct()
    # ``a`` comes first by code point, so it is suggested when both are equally common.
    rarer_first = F.when(F.col("b.customers") <= F.col("a.customers"), F.struct(F.col("b").alias("rare"), F.col("a").alias("common"))
                         ).otherwise(F.struct(F.col("a").alias("rare"), F.col("b").alias("common")))
    return pairs.select("customer_state", rarer_first.alias("_")).select(
        "customer_state", F.col("_.rare.city").alias("city_name"), F.col("_.common.city").alias("suggested_name"),
        F.col("_.rare.customers").alias("customers"), F.col("_.common.customers").alias("suggested_customers"))
