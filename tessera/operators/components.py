"""Connected components of links held in a DataFrame.

Links are rewired to ever smaller neighbours until each component is a star around its smallest
node. Every step is a grouping with partial aggregates and an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _towards_minimum(links: DataFrame) -> DataFrame:
    """Each node's links with the smallest node among itself and its neighbours."""
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lowest, "node").withColumn("low", F.least("node", "low"))


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Return ``node, component`` for every node of ``links(node, other)`` that has a smaller one.

    Ids are numbers or texts of one type; ``component`` is the smallest node reachable. A component's smallest
    node itself, and nodes without links, are not listed. Links to itself and repeated links
    change nothing.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    a, b = F.greatest("node", "other"), F.least("node", "other")
    links = links.select(a.alias("node"), b.alias("other")).where("node > other").distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _towards_minimum(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _towards_minimum(large.where("node > other").distinct())
        pairs = F.array(F.struct("node", F.col("low").alias("other")), F.struct(F.col("other").alias("node"), F.col("low").alias("other")))
        links = small.select(F.explode(pairs).alias("p")).select("p.*").where("node > other").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component"))
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
