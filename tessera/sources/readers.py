"""Readers that turn the stored collections into the library's domain tables.

Every reader imposes the declared schema, so only declared fields are loaded and a columnar
source reads only those columns. Renames follow the domain: ``_key``/``name`` become
``customer_id``/``customer_name`` (or the product equivalents), and each kind's
``<kind>_id``/``<kind>_value`` become ``signal_id``/``signal_value`` in the long form.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.keys import entity_number, key_after_slash
from tessera.sources.catalog import SourceSet
from tessera.sources.schemas import (
    DELIVERY_SCHEMA,
    DESIGN_SCHEMA,
    EDGE_SCHEMA,
    ENTITY_FULL_SCHEMA,
    ENTITY_SCHEMA,
    KIND_BY_NAME,
    KINDS,
    SignalKind,
)

ENTITY_ROLES = ("customer", "product")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep only the declared fields of an existing DataFrame, cast to their declared types.

    A declared field the DataFrame lacks is an error; fields it has beyond the declaration
    are dropped. Casts are ``try_cast``, so a value that does not fit becomes null instead of
    failing the job.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing declared fields: {missing}")
    return df.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_entities(spark: SparkSession, tables: SourceSet | str, role: str, metadata: bool = False) -> DataFrame:
    """Customers or products as ``<role>_id, <role>_name``, copied exactly as stored.

    With ``metadata`` the store's ``_id`` and ``_rev`` come along as ``doc_id`` and ``rev``.
    """
    if role not in ENTITY_ROLES:
        raise ValueError(f"role must be one of {ENTITY_ROLES}")
    tables = SourceSet.coerce(tables)
    source = tables.customers if role == "customer" else tables.products
    df = source.read(spark, ENTITY_FULL_SCHEMA if metadata else ENTITY_SCHEMA)
    renamed = df.withColumnsRenamed({"_key": f"{role}_id", "name": f"{role}_name"})
    if metadata:
        return renamed.withColumnsRenamed({"_id": "doc_id", "_rev": "rev"})
    return renamed


def read_customers(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    return read_entities(spark, tables, "customer")


def read_products(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    return read_entities(spark, tables, "product")


def numbered_entities(entities: DataFrame, role: str) -> DataFrame:
    """Entities that a signal number can reach, with that number as ``<role>_number``.

    Keys that spell no 32-bit integer are dropped here: no signal can ever match them.
    """
    number = f"{role}_number"
    return entities.withColumn(number, entity_number(f"{role}_id")).where(F.col(number).isNotNull())


def read_signals(
    spark: SparkSession,
    tables: SourceSet | str,
    kind: SignalKind | str,
    metadata: bool = True,
    where: Column | str | None = None,
    position: bool = False,
) -> DataFrame:
    """One kind's records in long form: ``kind, customer_id, product_id, signal_id,
    signal_value`` and, with ``metadata``, ``doc_id, record_key, quantity, window_type, ts``.

    ``where`` is applied right at the read in terms of the stored field names, so a columnar
    source skips unselected row groups and a document-store connector can push it to the
    store. ``position`` adds ``source_file_time``, ``source_file`` and ``source_row``, where
    each record sits in the stored files (file sources only): files in the order they were
    written, rows in stored order, which is the records' arrival order.
    """
    tables = SourceSet.coerce(tables)
    kind = KIND_BY_NAME[kind] if isinstance(kind, str) else kind
    df = tables.signal(kind.name).read(spark, kind.schema(metadata=metadata))
    if where is not None:
        df = df.where(where)
    columns = [
        F.lit(kind.name).alias("kind"),
        F.col("customer_id"),
        F.col("product_id"),
        F.col(kind.id_field).alias("signal_id"),
        F.col(kind.value_field).alias("signal_value"),
    ]
    if metadata:
        window = F.col("window_type") if kind.has_window_type else F.lit(None).cast("string")
        columns = (
            columns[:1]
            + [F.col("_id").alias("doc_id"), F.col("record_key")]
            + columns[1:]
            + [F.col("quantity"), window.alias("window_type"), F.col("timestamp").alias("ts")]
        )
    if position:
        columns += [
            F.col("_metadata.file_modification_time").alias("source_file_time"),
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.row_index").alias("source_row"),
        ]
    return df.select(*columns)


def read_all_signals(
    spark: SparkSession,
    tables: SourceSet | str,
    kinds=KINDS,
    metadata: bool = True,
    position: bool = False,
) -> DataFrame:
    """All kinds in one long table, tagged by ``kind``; for ``position`` see `read_signals`."""
    frames = [read_signals(spark, tables, kind, metadata=metadata, position=position) for kind in kinds]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_edges(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Edges with their endpoints exposed as entity keys: ``edge_key, customer_id,
    product_id, relation, created_at``. The keys are the text after the last ``/`` of
    ``_from`` and ``_to``, unchanged; edges to missing documents are kept."""
    tables = SourceSet.coerce(tables)
    df = tables.collection("edges").read(spark, EDGE_SCHEMA)
    return df.select(
        F.col("_key").alias("edge_key"),
        key_after_slash("_from").alias("customer_id"),
        key_after_slash("_to").alias("product_id"),
        "relation",
        "created_at",
    )


def read_designs(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Model-design fetch requests."""
    tables = SourceSet.coerce(tables)
    return tables.collection("designs").read(spark, DESIGN_SCHEMA)


def read_deliveries(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """The intake log: ``kind, doc_id, observed_at, arrived_at`` of every delivery of a signal document."""
    df = SourceSet.coerce(tables).collection("deliveries").read(spark, DELIVERY_SCHEMA)
    return df.select("kind", F.col("document_id").alias("doc_id"), "observed_at", "arrived_at")
