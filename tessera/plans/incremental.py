"""Incremental maintenance of a training matrix table: merge newly arrived signal records into
an existing matrix instead of rebuilding it.

The matrix lives in two tables under one folder (see ``MatrixTables``). A merge adds the cells the
new records touch and rebuilds only the rows of their pairs. It takes effect at once when it is
complete; one that fails midway leaves the matrix unchanged and can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_customers, read_products
from tessera.streaming.jobs import MatrixTables, StreamPaths


def merge_signals(spark: SparkSession, tables: SourceSet | str, root: str, records: DataFrame) -> MatrixTables:
    """Merge long-form signal ``records`` (``kind, customer_id, product_id, signal_id,
    signal_value, ts``) into the matrix under ``root``, creating it on first use. Merges into one matrix
    run one after another."""
    tables = SourceSet.coerce(tables)
    matrix = MatrixTables(spark, StreamPaths(root), read_customers(spark, tables), read_products(spark, tables))
    matrix.merge(records)
    return matrix
