"""Negative examples for training a recommender: products that a customer never bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordered import in_ranges, running, stored
from tessera.plans.offers import purchases
from tessera.sources.catalog import SourceSet

SEED = 11


def sampled_negatives(spark: SparkSession, tables: SourceSet | str, seed: int = SEED) -> DataFrame:
    """For every product a customer bought, one that other customers bought and this one never did, drawn
    with a chance in proportion to its number of buyers. The same tables and ``seed`` give the same draws.

    Think of all purchases in one line, sorted by product: a random place in it names a product by its
    popularity. A customer's own products are taken out of the line by drawing from what is left, and then
    moving the place on by the length of the own products before it. So no draw is ever thrown away, however
    much a customer has bought, and the grid of customers and products is never built.
    """
    bought = purchases(spark, tables).where("customer_id is not null and product_id is not null")
    by_product = [F.col("product_id").asc(), F.col("customer_id").asc()]
    line = running(in_ranges(bought, [], by_product), [], by_product, place=("sum", F.lit(1)))
    line = stored(line.withColumnRenamed("place_all", "length"), "purchase_line")
    products = line.groupBy("product_id").agg((F.min("place") - 1).alias("start"), F.count(F.lit(1)).alias("buyers"))

    own = line.select("customer_id", "product_id", "length").join(products, "product_id")
    by_start = [F.col("start").asc()]
    own = running(in_ranges(own, ["customer_id"], by_start), ["customer_id"], by_start, own=False, before=("sum", F.col("buyers")))
    left = F.col("length") - F.col("before_all")
    own = own.withColumns({"gap": F.col("start") - F.col("before"), "left": left}).where("left > 0")
    draw = F.pmod(F.xxhash64(F.lit(seed), "customer_id", "product_id"), F.col("left"))
    gaps = own.select("customer_id", F.col("gap").alias("place"), F.col("buyers"), F.lit(None).cast("string").alias("product_id"))
    draws = own.select("customer_id", draw.alias("place"), F.lit(0).cast("long").alias("buyers"), "product_id")

    in_line = [F.col("place").asc(), F.col("product_id").asc_nulls_first()]  # own products first: a draw at a gap lies past it
    moved = running(in_ranges(gaps.unionByName(draws), ["customer_id"], in_line), ["customer_id"], in_line, skipped=("sum", F.col("buyers")))
    moved = moved.where("product_id is not null").select("customer_id", "product_id", (F.col("place") + F.col("skipped") + 1).alias("place"))
    return moved.join(line.select("place", F.col("product_id").alias("negative_product_id")), "place").drop("place")
