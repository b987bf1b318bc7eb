"""Training-matrix jobs: the matrix under each pick, its preview, export, counts and fill.

Each function takes a session and the collections (a ``SourceSet`` or a folder of
``<table>.parquet``) and returns a DataFrame. Jobs whose product is a written folder write it
under a fresh folder of the shared work area and return what was written, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import PAIR_KEYS
from tessera.plans.analytics import EDGE_RELATIONS, edge_interaction_counts
from tessera.plans.job import MatrixJobSettings, run_matrix_job
from tessera.plans.matrix import build_discovered_matrix, build_training_matrix, signal_records
from tessera.session import work_dir
from tessera.sinks.files import read_csv_text, write_csv, write_parquet
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_customers, read_products
from tessera.sources.schemas import IDENTITY_COLUMNS, KINDS, value_columns

# Rows shown by the preview.
PREVIEW_ROWS = 10_000

# Cutoff of the point-in-time matrix: the end of April 2026, UTC.
AS_OF_CUTOFF = "2026-04-30 23:59:59.999999"


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = write_parquet(df, work_dir(spark, name))
    return spark.read.parquet(path)


def training_matrix(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """The matrix job run from settings, earliest pick: written as Parquet, returned read back."""
    settings = MatrixJobSettings(sources=SourceSet.coerce(tables), output=work_dir(spark, "training_matrix"))
    return spark.read.parquet(run_matrix_job(spark, settings).output)


def training_matrix_latest(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """The matrix with each cell resolved to its most recent observation."""
    return _write_and_read(spark, build_training_matrix(spark, tables, pick="latest"), "training_matrix_latest")


def matrix_with_edge_features(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """The matrix with how often each pair's edges say purchased, viewed and returned, 0 if none."""
    counts = edge_interaction_counts(spark, tables).select(*PAIR_KEYS, *EDGE_RELATIONS)
    joined = build_training_matrix(spark, tables).join(counts, PAIR_KEYS, "left")
    filled = joined.fillna(0, list(EDGE_RELATIONS)).select(*IDENTITY_COLUMNS, *value_columns(), *EDGE_RELATIONS)
    return _write_and_read(spark, filled, "matrix_with_edge_features")


def matrix_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every value that differs between two builds of the matrix: ``customer_id, product_id,
    column_name, old_value, new_value``. A pair that a build lacks has nulls there."""
    names = value_columns()
    sides = [build.select(*PAIR_KEYS, F.struct(*names).alias(side)) for build, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], PAIR_KEYS, "full")
    values = F.array(
        *[F.struct(F.lit(n).alias("column_name"), F.col(f"old.{n}").alias("old_value"), F.col(f"new.{n}").alias("new_value")) for n in names]
    )
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return both.select(*PAIR_KEYS, F.explode(changed).alias("change")).select(*PAIR_KEYS, "change.*")


def training_matrix_as_of(spark: SparkSession, tables: SourceSet | str, cutoff: str = AS_OF_CUTOFF) -> DataFrame:
    """Point-in-time matrix from records stamped at or before ``cutoff`` (UTC)."""
    return build_training_matrix(spark, tables, as_of=cutoff)


def training_matrix_any(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """The matrix with each cell taken from any of its records, as a plain ``first`` does."""
    return build_training_matrix(spark, tables, pick="any")


def training_matrix_discovered(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """One value column per signal id found in the data, named kind_id, in string order."""
    return build_discovered_matrix(spark, tables)


def matrix_preview(spark: SparkSession, tables: SourceSet | str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` matrix rows by customer key then product key (code-point order)."""
    matrix = build_training_matrix(spark, tables)
    return matrix.orderBy("customer_id", "product_id").limit(rows)


def export_matrix_csv(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """The matrix written as CSV with a header and ``\\N`` for null, read back as text."""
    matrix = build_training_matrix(spark, tables)
    path = write_csv(matrix, work_dir(spark, "matrix_csv"))
    return read_csv_text(spark, path, matrix.columns)


def _count_row(stage: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")


def stage_counts(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Row counts at each stage of the matrix job as ``(stage, row_count)``.

    The grid and the grid left-joined with each kind's pairs all have
    ``customers x products`` rows; that number is computed from the two counts, never by
    building the grid.
    """
    tables = SourceSet.coerce(tables)
    customers = read_customers(spark, tables)
    products = read_products(spark, tables)
    n_customers = customers.agg(F.count(F.lit(1)).cast("long")).scalar()
    n_products = products.agg(F.count(F.lit(1)).cast("long")).scalar()
    carrier = spark.range(1)
    grid = carrier.select(F.lit("grid").alias("stage"), (n_customers * n_products).alias("row_count"))
    rows = [_count_row("customers", customers), _count_row("products", products), grid]
    signals = signal_records(spark, tables)
    for kind in KINDS:
        pairs = signals.where(F.col("kind") == kind.name).select(*PAIR_KEYS).distinct()
        rows.append(_count_row(f"{kind.name}_pairs", pairs))
    for kind in KINDS:
        plural = {"feature": "features", "inference": "inferences", "label": "labels"}[kind.name]
        rows.append(grid.withColumn("stage", F.lit(f"with_{plural}")))
    rows.append(_count_row("matrix", build_training_matrix(spark, tables)))
    return reduce(lambda a, b: a.unionByName(b), rows)


def matrix_fill_rates(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per value column: ``position``, ``non_null`` rows and ``fill_rate`` over matrix rows
    (null when the matrix is empty). One pass over the matrix."""
    matrix = build_training_matrix(spark, tables)
    names = value_columns(KINDS)
    totals = matrix.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in names]
    )
    entries = ", ".join(f"'{c}', {n}, `{c}`" for n, c in enumerate(names, start=1))
    long = totals.selectExpr("_rows", f"stack({len(names)}, {entries}) AS (column_name, position, non_null)")
    return long.select(
        "column_name",
        F.col("position").cast("int"),
        F.col("non_null").cast("long"),
        F.when(F.col("_rows") > 0, F.col("non_null") / F.col("_rows")).alias("fill_rate"),
    )
