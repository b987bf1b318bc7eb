"""Training data as it was known at the time, and how well a model trained on it would have done.

A plain matrix joins features to labels whatever their times, so a model can learn from values that
came after the outcome. Here every label sees only what had been observed by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.picks import latest_key, unpack_value
from tessera.functions.times import utc_day
from tessera.operators.cells import PAIR_KEYS
from tessera.operators.entities import attach_entities
from tessera.operators.models import purchase_probability, saved_classifier, train_purchase_classifier
from tessera.operators.ordered import in_ranges, running
from tessera.operators.pivot import listed_columns
from tessera.plans.matrix import signal_records
from tessera.session import work_dir
from tessera.sinks.files import write_parquet
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_customers, read_products, read_signals
from tessera.sources.schemas import FEATURE, IDENTITY_COLUMNS, INFERENCE, LABEL, PURCHASE_LABEL_ID

BACKTEST_COLUMNS = "month date, label_doc_id string, customer_id string, product_id string, label int, probability double"


def build_matrix_as_of_labels(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """One row per label document with the pair's latest features and inferences up to its time.

    Signals and labels of a pair are read in time order in one pass. Each signal id keeps a running
    maximum of its packed time and value, so nothing is joined by time, and a pair with very many
    records spreads over several tasks.
    """
    tables = SourceSet.coerce(tables)
    complete = " and ".join(f"{c} is not null" for c in (*PAIR_KEYS, LABEL.value_field, "timestamp"))
    labels = read_signals(spark, tables, LABEL, where=F.expr(complete) & F.col(LABEL.id_field).isin(list(LABEL.listed_ids)))
    labels = labels.dropDuplicates(["doc_id"]).select(
        *PAIR_KEYS, "ts", F.col("doc_id").alias("label_doc_id"), F.col("signal_id").alias("label_id"), F.col("signal_value").alias("label_value")
    )
    kinds = [FEATURE, INFERENCE]
    signals = signal_records(spark, tables, kinds, {kind.name: list(kind.listed_ids) for kind in kinds})
    signals = signals.where("ts is not null").join(labels.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi")

    columns = listed_columns(kinds)
    known = {
        name: ("max", F.when((F.col("kind") == kind) & (F.col("signal_id") == i), latest_key(F.col("ts"), F.col("signal_value"))))
        for kind, i, name in columns
    }
    order = [F.col("ts").asc(), F.col("label_doc_id").asc_nulls_first()]  # a label sees signals of its own moment
    rows = signals.unionByName(labels, allowMissingColumns=True)
    seen = running(in_ranges(rows, PAIR_KEYS, order), PAIR_KEYS, order, **known).where("label_doc_id is not null")
    values = [unpack_value("latest", F.col(name)).alias(name) for _, _, name in columns]
    matrix = seen.select(*PAIR_KEYS, "label_doc_id", "label_id", "label_value", F.col("ts").alias("label_at"), *values)
    known_pairs = attach_entities(matrix, read_customers(spark, tables), read_products(spark, tables))
    return known_pairs.select("label_doc_id", *IDENTITY_COLUMNS, "label_id", "label_value", "label_at", *[name for _, _, name in columns])


def matrix_as_of_each_label(spark: SparkSession, tables: SourceSet | str, output: str | None = None) -> DataFrame:
    """The matrix with signals as known when each label was observed, written to ``output`` in place of
    what is there (by default a new folder of the work area), and read back."""
    path = output or work_dir(spark, "matrix_as_of_each_label")
    return spark.read.parquet(write_parquet(build_matrix_as_of_labels(spark, tables), path))


def monthly_backtest(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Purchase probabilities for the labels of every UTC month but the first, each month by a model that
    learned from the labels before it and from nothing later."""
    examples = matrix_as_of_each_label(spark, tables).where((F.col("label_id") == PURCHASE_LABEL_ID) & F.col("label_value").isin(0, 1))
    examples = examples.select(
        F.trunc(utc_day("label_at"), "month").alias("month"), "label_doc_id", "customer_id", "product_id",
        F.col("label_value").alias("label"), *FEATURE.column_names(),
    )
    examples = spark.read.parquet(write_parquet(examples, work_dir(spark, "backtest_examples")))
    months = [row.month for row in examples.select("month").distinct().orderBy("month").collect()]
    output, columns = work_dir(spark, "backtest"), [c.split()[0] for c in BACKTEST_COLUMNS.split(", ")]
    for month in months[1:]:
        model = train_purchase_classifier(examples.where(F.col("month") < month))
        model = saved_classifier(model, work_dir(spark, "backtest_model"))
        predicted = purchase_probability(model, examples.where(F.col("month") == month))
        write_parquet(predicted.select(*columns), f"{output}/{month}")
    predictions = spark.read.schema(BACKTEST_COLUMNS)
    return predictions.parquet(*[f"{output}/{month}" for month in months[1:]]) if months[1:] else spark.createDataFrame([], BACKTEST_COLUMNS)
