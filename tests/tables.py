"""Builds small collections in the stored layout, one ``<table>.parquet`` folder each."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tessera.sources.schemas import DESIGN_SCHEMA, EDGE_SCHEMA, ENTITY_FULL_SCHEMA, KIND_BY_NAME


def nullable(schema: T.StructType) -> T.StructType:
    """The schema with every field nullable: stored documents may break the declaration."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


def _ts(value):
    if value is None or isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value)


def write_tables(spark: SparkSession, customers, products, signals, designs=(), edges=()) -> str:
    """Write the collections to a new folder and return it.

    ``customers``/``products``: (key, name). ``signals``: (kind, customer, product, id, value,
    timestamp[, doc_id]); documents get ids in order unless given.
    """
    folder = tempfile.mkdtemp(prefix="tessera-tables-")
    entity = lambda role, rows: [(f"{role}/{k}", k, "r1", n) for k, n in rows]
    spark.createDataFrame(entity("retail_customer", customers), nullable(ENTITY_FULL_SCHEMA)).write.parquet(
        os.path.join(folder, "retail_customer.parquet"))
    spark.createDataFrame(entity("retail_product", products), nullable(ENTITY_FULL_SCHEMA)).write.parquet(
        os.path.join(folder, "retail_product.parquet"))
    for name, kind in KIND_BY_NAME.items():
        rows = []
        for n, s in enumerate(signals):
            if s[0] != name:
                continue
            doc = s[6] if len(s) > 6 else f"doc{n:06d}"
            base = [doc, "rk", s[1], s[2], s[3], s[4], ""]
            if kind.has_window_type:
                base.append("1d")
            base.append(_ts(s[5]))
            rows.append(tuple(base))
        spark.createDataFrame(rows, nullable(kind.schema(metadata=True))).write.parquet(os.path.join(folder, f"{kind.table}.parquet"))
    spark.createDataFrame(list(designs), nullable(DESIGN_SCHEMA)).write.parquet(os.path.join(folder, "model_design.parquet"))
    spark.createDataFrame(list(edges), nullable(EDGE_SCHEMA)).write.parquet(os.path.join(folder, "customer_product_edge.parquet"))
    return folder
