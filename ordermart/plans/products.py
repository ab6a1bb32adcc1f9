"""Reports on single products: how their price moved, and their place among products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.cleaning import parse_amount, trimmed
from ordermart.operators.facts import clean_orders
from ordermart.operators.reextracts import latest_rows
from ordermart.operators.sequences import with_previous
from ordermart.plans.sales import products_bought_together

#: Chance that the random walk of :func:`product_importance` follows a link.
FOLLOW = 0.85
#: Steps between two looks at whether the walk has settled, and the relative error it may still have then.
STEPS = 4
TOLERANCE = 5e-4


def product_price_changes(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Every sold order line with the price at its product's previous sale and the change since then.

    Lines and orders count once, from their latest extract.  Lines without a valid
    price or a dated order are left out.
    """
    lines = latest_rows(raw_items, ["order_id", "order_item_id"]).select(
        *[trimmed(c).alias(c) for c in ("order_id", "order_item_id", "product_id")], parse_amount("price").alias("price"))
    sold = clean_orders(latest_rows(raw_orders, ["order_id"])).select(
        "order_id", F.col("order_purchase_timestamp").alias("sold_at"))
    sales = lines.where("price IS NOT NULL").join(sold.where("sold_at IS NOT NULL"), "order_id").select(
        "order_id", "order_item_id", "product_id", "sold_at", "price")
    compared = with_previous(sales, "product_id", ["sold_at", "order_id", "order_item_id"], ["sold_at", "price"])
    change = (F.col("price") - F.col("previous_price")).cast("decimal(11,2)")
    return compared.withColumn("price_change", change)


def product_importance(raw_items: DataFrame) -> DataFrame:
    """Every product that was bought with others, its linked products and its importance in that network.

    Importance is the share of time that an endless random walk spends at a
    product.  It mostly follows links, heavier ones more often, and now and then
    jumps to any product.  The walk starts where one that only followed links would
    settle, each product's share of all link weight.  An error, measured against
    those shares, shrinks by ``FOLLOW`` or more with each step; so the last step's
    change bounds what is left, and the walk ends once that is within ``TOLERANCE``
    of every importance.
    """
    pairs = products_bought_together(raw_items).select(
        F.col("product_id_a").alias("source"), F.col("product_id_b").alias("product_id"), F.col("orders_together").alias("weight"))
    links = pairs.unionByName(pairs.select(
        F.col("product_id").alias("source"), F.col("source").alias("product_id"), "weight")).checkpoint()
    members = links.groupBy(F.col("source").alias("product_id")).agg(
        F.count(F.lit(1)).alias("related_products"), F.sum("weight").alias("linked"))
    total, count = members.agg(F.sum("linked"), F.count(F.lit(1))).first()
    if not count:
        return members.select("product_id", "related_products", F.lit(0.0).alias("importance"))
    members = members.withColumn("share", F.col("linked") / F.lit(float(total))).checkpoint()
    chances = links.join(members.select(F.col("product_id").alias("source"), "linked"), "source").select(
        "source", "product_id", (F.col("weight") / F.col("linked")).alias("chance")).checkpoint()
    walk = members.select("product_id", F.col("share").alias("importance"))
    left = None
    while left is None or left > TOLERANCE:
        for _ in range(STEPS):
            before = walk
            walk = chances.join(before.withColumnRenamed("product_id", "source"), "source").groupBy("product_id").agg(
                (F.sum(F.col("importance") * F.col("chance")) * FOLLOW + (1 - FOLLOW) / count).alias("importance"))
        moved = walk.join(before.withColumnRenamed("importance", "earlier"), "product_id").join(members, "product_id").select(
            "product_id", "related_products", "importance", "share",
            (F.abs(F.col("importance") - F.col("earlier")) / F.col("share")).alias("change")).checkpoint()
        change, lowest = moved.agg(F.max("change"), F.min(F.col("importance") / F.col("share"))).first()
        left = change * FOLLOW / (1 - FOLLOW) / lowest
        walk = moved.select("product_id", "importance")
    return moved.select("product_id", "related_products", "importance")
