"""Matching integer signal numbers to text entity keys.

A signal number matches every entity whose key spells it (see ``entity_number``). The entity
side is cast, never the signal side, so signal grouping is unchanged. Joins are plain equi
joins: adaptive execution broadcasts an entity table whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides, splitting the
partitions of a hot entity (a best-selling product) with its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.readers import numbered_entities


def attach_entities(pairs: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Replace the signal numbers ``customer_id``/``product_id`` of ``pairs`` by the matching
    entities' keys and names. Rows whose numbers match no entity are dropped.

    Output: ``customer_id, customer_name, product_id, product_name`` (keys as stored) followed
    by the remaining columns of ``pairs``.
    """
    rest = [c for c in pairs.columns if c not in ("customer_id", "product_id")]
    numbered = pairs.withColumnsRenamed({"customer_id": "customer_number", "product_id": "product_number"})
    matched = numbered.join(numbered_entities(customers, "customer"), "customer_number").join(
        numbered_entities(products, "product"), "product_number"
    )
    return matched.select("customer_id", "customer_name", "product_id", "product_name", *rest)


def known_numbers(entities: DataFrame, role: str) -> DataFrame:
    """Distinct numbers that some entity of ``role`` spells, as ``<role>_number``."""
    return numbered_entities(entities, role).select(f"{role}_number").distinct()


def flag_known(signals: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``signals`` with booleans ``customer_known`` and ``product_known``: whether the
    record's number matches some entity. Each signal row is kept exactly once."""
    c = known_numbers(customers, "customer").withColumn("customer_known", F.lit(True))
    p = known_numbers(products, "product").withColumn("product_known", F.lit(True))
    flagged = signals.join(c, signals["customer_id"] == c["customer_number"], "left").drop("customer_number")
    flagged = flagged.join(p, flagged["product_id"] == p["product_number"], "left").drop("product_number")
    return flagged.withColumns(
        {
            "customer_known": F.coalesce(F.col("customer_known"), F.lit(False)),
            "product_known": F.coalesce(F.col("product_known"), F.lit(False)),
        }
    )
