"""Data-quality operators: what breaks matching, which documents fail the declared schema,
and where signals point at entities that do not exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import entity_number, is_padded_key
from tessera.operators.entities import flag_known
from tessera.sources.schemas import KINDS

# Longest entity name kept without a warning.
MAX_NAME_CHARS = 200

# Validation checks in the order they are applied; the first failing one is the reason.
SIGNAL_CHECKS = ("null_customer", "null_product", "null_id", "null_value", "null_timestamp", "unknown_id", "orphan")


def listed_id_condition(kinds=KINDS) -> Column:
    """True when ``signal_id`` is one of its kind's listed ids."""
    cond = F.lit(False)
    for kind in kinds:
        cond = cond | ((F.col("kind") == kind.name) & F.col("signal_id").isin(list(kind.listed_ids)))
    return cond


def failed_check(kinds=KINDS) -> Column:
    """The first failing check of a flagged signal row, or ``'ok'``."""
    return (
        F.when(F.col("customer_id").isNull(), "null_customer")
        .when(F.col("product_id").isNull(), "null_product")
        .when(F.col("signal_id").isNull(), "null_id")
        .when(F.col("signal_value").isNull(), "null_value")
        .when(F.col("ts").isNull(), "null_timestamp")
        .when(~listed_id_condition(kinds), "unknown_id")
        .when(~(F.col("customer_known") & F.col("product_known")), "orphan")
        .otherwise("ok")
    )


def validate_signal_rows(signals: DataFrame, customers: DataFrame, products: DataFrame, kinds=KINDS) -> DataFrame:
    """Every stored signal row with a ``reason``: the first failing check, ``'ok'``, or
    ``'repeated'`` for every copy of a document after the first.

    Copies are told apart by ``position``, a number of each row that must be the same on every
    read. The first copy of each document is found with an aggregate (combined map-side, so a
    document stored very many times is not gathered in one task) and joined back.
    """
    firsts = signals.groupBy("kind", "doc_id").agg(F.min("position").alias("_first"))
    flagged = flag_known(signals, customers, products)
    marked = flagged.join(firsts, ["kind", "doc_id"], "left")
    reason = F.when(F.col("position") != F.col("_first"), "repeated").otherwise(failed_check(kinds))
    return marked.withColumn("reason", reason).drop("position", "_first", "customer_known", "product_known")


def entity_problems(entities: DataFrame, role: str) -> DataFrame:
    """One row per problem of an entity document: ``entity, key, problem``.

    Problems: ``key_not_integer``, ``key_padded``, ``name_null``, ``name_untrimmed`` (leading
    or trailing white space) and ``name_long`` (over ``MAX_NAME_CHARS`` characters).
    """
    key, name = F.col(f"{role}_id"), F.col(f"{role}_name")
    number = entity_number(key)
    checks = F.array(
        F.when(number.isNull(), F.lit("key_not_integer")),
        F.when(number.isNotNull() & is_padded_key(key), F.lit("key_padded")),
        F.when(name.isNull(), F.lit("name_null")),
        F.when(name.rlike(r"^\s|\s$"), F.lit("name_untrimmed")),
        F.when(F.length(name) > MAX_NAME_CHARS, F.lit("name_long")),
    )
    return entities.select(
        F.lit(role).alias("entity"),
        key.alias("key"),
        F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("problem"),
    )


def orphan_documents(documents: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Documents with non-null keys whose customer or product number matches no entity, with
    ``missing`` = ``customer``, ``product`` or ``both``."""
    flagged = flag_known(documents, customers, products)
    missing = (
        F.when(~F.col("customer_known") & ~F.col("product_known"), "both")
        .when(~F.col("customer_known"), "customer")
        .when(~F.col("product_known"), "product")
    )
    return flagged.withColumn("missing", missing).where(F.col("missing").isNotNull())
