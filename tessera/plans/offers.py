"""Jobs on purchases: products bought together, and offers of well-scored products not bought yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.cells import resolve_cells
from tessera.operators.entities import attach_entities
from tessera.plans.matrix import signal_records
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_customers, read_edges, read_products
from tessera.sources.schemas import INFERENCE

# The model score offers are ranked by, and how many each customer gets.
OFFER_SCORE_ID = 210
OFFERS = 5
# Customers with more different purchases have these paired in blocks of about this many, each pair of blocks by itself.
BLOCK_PRODUCTS = 1_000


def purchases(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Each customer key with each product key they have bought, once."""
    return read_edges(spark, tables).where("relation = 'purchased'").select("customer_id", "product_id").distinct()


def products_bought_together(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """For every two products with a common buyer: how many customers bought both and each, and the
    share of both among the buyers of either. The pairs of a very busy customer arise in many tasks."""
    bought = purchases(spark, tables)
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_PRODUCTS).alias("blocks")
    busy = bought.groupBy("customer_id").agg(blocks).where("blocks > 1")
    placed = bought.join(busy, "customer_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    own, every = F.pmod(F.xxhash64("product_id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    one = placed.select("customer_id", "product_id", own.alias("block"), every.alias("other_block"))
    other = placed.select("customer_id", F.col("product_id").alias("other_product_id"), every.alias("block"), own.alias("other_block"))
    together = one.join(other, ["customer_id", "block", "other_block"]).where("product_id < other_product_id")
    together = together.groupBy("product_id", "other_product_id").agg(F.count(F.lit(1)).alias("customers"))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("product_buyers"))
    counted = together.join(buyers, "product_id").join(
        buyers.withColumnsRenamed({"product_id": "other_product_id", "product_buyers": "other_buyers"}), "other_product_id"
    )
    either = F.col("product_buyers") + F.col("other_buyers") - F.col("customers")
    return counted.select(
        "product_id", "other_product_id", "customers", "product_buyers", "other_buyers", (F.col("customers") / either).alias("similarity")
    )


def unbought_product_offers(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Each customer's five best-scored products that they have not bought, by their latest scores."""
    scores = resolve_cells(signal_records(spark, tables, [INFERENCE], {INFERENCE.name: [OFFER_SCORE_ID]}), "latest")
    scores = scores.where("signal_value is not null")
    known = attach_entities(scores, read_customers(spark, tables), read_products(spark, tables))
    unbought = known.join(purchases(spark, tables), ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc("signal_value"), "product_id")
    ranked = unbought.withColumn("rank_no", F.row_number().over(best)).where(F.col("rank_no") <= OFFERS)
    return ranked.select("customer_id", "rank_no", "product_id", "product_name", F.col("signal_value").alias("score"))
