"""Model-design jobs: each fetch request of a design limits the matrix to the customers its
row condition admits and the products its column condition admits.

Conditions are SQL boolean expressions stored in the design table, over ``customer_id,
customer_name`` (rows) or ``product_id, product_name`` (columns). A null condition admits
everything; a condition that evaluates to null excludes. The design table is a small control
table: its rows become expressions in the plan, so every condition is evaluated by Spark on
the entity tables in one pass, before any pairing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions.predicates import any_not_null, sql_condition, sql_filter
from tessera.operators.joins import pair_grid
from tessera.operators.pivot import listed_columns
from tessera.plans.matrix import build_matrix_with_empty_pairs, wide_signals
from tessera.session import work_dir
from tessera.sinks.files import read_csv_text, write_csv, write_parquet
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import numbered_entities, read_customers, read_designs, read_products
from tessera.sources.schemas import IDENTITY_COLUMNS

# The fetch whose grid includes pairs without signals, and the fetch exported as CSV.
SCORING_FETCH = "vip_segment"
CSV_FETCH = "customer_product.csv"


def fetch_requests(
    spark: SparkSession, tables: SourceSet | str, fetch_name: str | None = None, design_path: str | None = None
) -> list[Row]:
    """The stored fetch requests, or only that of one name or those of one design."""
    designs = read_designs(spark, tables)
    for column, wanted in (("fetch_name", fetch_name), ("design_path", design_path)):
        if wanted is not None:
            designs = designs.where(F.col(column) == wanted)
    rows = designs.collect()
    if not rows and (fetch_name is not None or design_path is not None):
        raise ValueError(f"no fetch request with name {fetch_name!r} and design path {design_path!r}")
    return rows


def admitted(entities: DataFrame, role: str, requests: list[Row]) -> DataFrame:
    """Entities that some request admits, with ``<role>_fetches``, the names of those that do.

    The disjunction of all conditions is applied first as a plain filter, so conditions on
    stored fields reach the scan and entities no request admits are never read.
    """
    field, fetches = "row_condition" if role == "customer" else "column_condition", f"{role}_fetches"
    conditions = [sql_condition(r[field]) for r in requests]
    if not conditions:
        return entities.where(F.lit(False)).withColumn(fetches, F.array().cast("array<string>"))
    if all(r[field] is not None and r[field].strip() for r in requests):
        entities = entities.where(reduce(or_, [sql_filter(r[field]) for r in requests]))
    names = F.array(*[F.when(c, F.lit(r["fetch_name"])) for c, r in zip(conditions, requests)])
    return entities.withColumn(fetches, F.filter(names, lambda n: n.isNotNull())).where(F.size(fetches) > 0)


def build_design_matrices(spark: SparkSession, tables: SourceSet | str, requests: list[Row]) -> DataFrame:
    """Matrix rows of every fetch request, tagged with ``fetch_name``: the training-matrix
    rows whose customer and product the request admits.

    A wide row is copied per request only at the end, when both of its sides are known to be
    admitted."""
    tables = SourceSet.coerce(tables)
    columns = listed_columns()
    names = [name for _, _, name in columns]
    wide = wide_signals(spark, tables, columns).where(any_not_null(names))
    customers = numbered_entities(admitted(read_customers(spark, tables), "customer", requests), "customer")
    products = numbered_entities(admitted(read_products(spark, tables), "product", requests), "product")
    numbered = wide.withColumnsRenamed({"customer_id": "customer_number", "product_id": "product_number"})
    matched = numbered.join(customers, "customer_number").join(products, "product_number")
    fetch = F.explode(F.array_intersect("customer_fetches", "product_fetches")).alias("fetch_name")
    return matched.select(fetch, *IDENTITY_COLUMNS, *names)


def write_design_matrices(spark: SparkSession, tables: SourceSet | str, requests: list[Row]) -> DataFrame:
    """The requests' matrices, written as one folder per ``fetch_name`` and returned read back.
    Rows are dealt by request before the write, so a folder gets few files, large ones split."""
    matrices = build_design_matrices(spark, tables, requests)
    dealt = matrices.hint("rebalance", "fetch_name")
    path = write_parquet(dealt, work_dir(spark, "design_matrices"), partition_by=["fetch_name"])
    return spark.read.schema(matrices.schema).parquet(path).select(*matrices.columns)


def matrix_from_design(spark: SparkSession, tables: SourceSet | str, design_path: str | None = None) -> DataFrame:
    """One training matrix per fetch request, of one design or of all."""
    return write_design_matrices(spark, tables, fetch_requests(spark, tables, design_path=design_path))


def _admitted_sides(spark, tables, fetch_name):
    requests = fetch_requests(spark, tables, fetch_name)
    customers = admitted(read_customers(spark, tables), "customer", requests).drop("customer_fetches")
    products = admitted(read_products(spark, tables), "product", requests).drop("product_fetches")
    return customers, products


def design_pair_grid(spark: SparkSession, tables: SourceSet | str, fetch_name: str = SCORING_FETCH) -> DataFrame:
    """Every admitted customer with every admitted product of one fetch request."""
    customers, products = _admitted_sides(spark, tables, fetch_name)
    return pair_grid(customers, products).select(*IDENTITY_COLUMNS)


def design_matrix_with_empty_pairs(
    spark: SparkSession, tables: SourceSet | str, fetch_name: str = SCORING_FETCH
) -> DataFrame:
    """The scoring grid of one fetch request: every admitted pair, with signal values where
    present and nulls elsewhere."""
    customers, products = _admitted_sides(spark, tables, fetch_name)
    return build_matrix_with_empty_pairs(spark, tables, customers, products)


def design_fetch_csv_export(spark: SparkSession, tables: SourceSet | str, fetch_name: str = CSV_FETCH) -> DataFrame:
    """One fetch request's matrix exported as CSV into a folder named after the fetch, read
    back as text."""
    matrix = build_design_matrices(spark, tables, fetch_requests(spark, tables, fetch_name)).drop("fetch_name")
    path = write_csv(matrix, f"{work_dir(spark, 'design_exports')}/{fetch_name}")
    return read_csv_text(spark, path, matrix.columns)
