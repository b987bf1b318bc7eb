"""Erasing customers from the stored collections, as a deletion request demands."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import entity_number, key_after_slash
from tessera.session import work_dir
from tessera.sinks.files import write_parquet
from tessera.sources.catalog import SIGNAL_COLLECTIONS, TABLE_NAMES, SourceSet

# The customers of the request at hand, by number.
REQUESTED = (100000007, 100000019, 100000023)


def _is_any(number: Column, customers: Sequence[int]) -> Column:
    return F.coalesce(number.isin(list(customers)), F.lit(False))


def erase_customers(
    spark: SparkSession, tables: SourceSet | str, customers: Sequence[int] = REQUESTED, folder: str | None = None
) -> DataFrame:
    """Write the collections anew without the given customers; return ``table_name, rows_before, rows_erased``.

    The new tables go to ``<folder>/<table>.parquet`` (a fresh work folder if none is named), which must not hold them
    yet, with all stored fields. The old ones stay for the caller to drop once the report is accepted. Besides the customers' own
    documents, edges and signals, this finds signals that lost their customer number but share the record key
    of an erased one, and the log entries of every erased signal. Rows are counted as read and as written.
    """
    tables = SourceSet.coerce(tables)
    folder = (folder or work_dir(spark, "erased")).rstrip("/")
    before = {name: tables.collection(name).read_stored(spark) for name in ("customers", *SIGNAL_COLLECTIONS.values(), "deliveries", "edges")}
    kept = {
        "customers": before["customers"].where(~_is_any(entity_number("_key"), customers)),
        "edges": before["edges"].where(~_is_any(entity_number(key_after_slash("_from")), customers)),
    }

    signals = {kind: before[name] for kind, name in SIGNAL_COLLECTIONS.items()}
    named = {kind: rows.where(_is_any(F.col("customer_id"), customers)) for kind, rows in signals.items()}
    record_keys = reduce(DataFrame.unionByName, [rows.select("record_key") for rows in named.values()]).distinct()
    documents = []
    for kind, rows in signals.items():
        # Only the few rows without a customer number have to be looked up.
        unnamed = rows.where("customer_id is null")
        others = rows.where(F.col("customer_id").isNotNull() & ~_is_any(F.col("customer_id"), customers))
        kept[SIGNAL_COLLECTIONS[kind]] = others.unionByName(unnamed.join(record_keys, "record_key", "left_anti").select(*rows.columns))
        erased = named[kind].select("_id").union(unnamed.join(record_keys, "record_key", "left_semi").select("_id"))
        documents.append(erased.select(F.lit(kind).alias("kind"), F.col("_id").alias("document_id")))
    documents = reduce(DataFrame.unionByName, documents).distinct()
    log = before["deliveries"]
    kept["deliveries"] = log.join(documents, ["kind", "document_id"], "left_anti").select(*log.columns)

    counts = []
    for name, rows in before.items():
        path = write_parquet(kept[name], f"{folder}/{TABLE_NAMES[name]}.parquet", mode="error")
        for read, sign in ((rows, 1), (spark.read.schema(rows.schema).parquet(path), -1)):
            n = F.count(F.lit(1))
            counts.append(read.agg((n if sign > 0 else F.lit(0)).alias("before"), (n * sign).alias("erased")).withColumn("table_name", F.lit(TABLE_NAMES[name])))
    totals = reduce(DataFrame.unionByName, counts).groupBy("table_name")
    return totals.agg(F.sum("before").alias("rows_before"), F.sum("erased").alias("rows_erased"))
