"""Model jobs over the training matrix: train and evaluate the purchase classifier, score the
unlabelled pairs with it, and recommend unseen products per customer.

The matrix and the ratings are written once and read back, as training passes over them many times."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.predicates import any_not_null
from tessera.operators.cells import resolve_cells
from tessera.operators.entities import attach_entities
from tessera.operators.models import (
    implicit_ratings,
    is_held_out,
    purchase_examples,
    purchase_probability,
    recommend_unseen,
    saved_classifier,
    train_purchase_classifier as fit_classifier,
)
from tessera.operators.ordered import stored
from tessera.plans.matrix import signal_records
from tessera.plans.training import training_matrix
from tessera.session import work_dir
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import numbered_entities, read_customers, read_products
from tessera.sources.schemas import FEATURE


def _fit_and_save(spark: SparkSession, matrix: DataFrame) -> tuple[PipelineModel, DataFrame]:
    examples = purchase_examples(matrix)
    model = fit_classifier(examples.where(~is_held_out()))
    return saved_classifier(model, work_dir(spark, "purchase_classifier")), examples


def train_purchase_classifier(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Train on labelled matrix rows outside the held-out fifth, save the model, and return
    its purchase probability for every held-out row."""
    model, examples = _fit_and_save(spark, training_matrix(spark, tables))
    held_out = examples.where(is_held_out()).select("customer_id", "product_id", "label", *FEATURE.column_names())
    return purchase_probability(model, held_out).select("customer_id", "product_id", "label", "probability")


def score_unlabelled_pairs(spark: SparkSession, tables: SourceSet | str, model_path: str | None = None) -> DataFrame:
    """Purchase probability of every matrix pair that has features and no label, from the
    classifier saved at ``model_path``, or from one trained and saved now the same way."""
    matrix = training_matrix(spark, tables)
    model = PipelineModel.load(model_path) if model_path else _fit_and_save(spark, matrix)[0]
    unlabelled = matrix.where(
        any_not_null(FEATURE.column_names()) & F.col("label_310").isNull() & F.col("label_311").isNull()
    ).select("customer_id", "product_id", *FEATURE.column_names())
    return purchase_probability(model, unlabelled).select("customer_id", "product_id", "probability")


def als_product_recommendations(spark: SparkSession, tables: SourceSet | str, count: int = 10) -> DataFrame:
    """Ten products per customer that the customer has no signal for, from implicit ALS over
    the customer-product signal matrix of known customers and products."""
    tables = SourceSet.coerce(tables)
    ratings = implicit_ratings(resolve_cells(signal_records(spark, tables)))
    customers = numbered_entities(read_customers(spark, tables), "customer").select(
        F.col("customer_number").alias("customer_id")
    )
    products = numbered_entities(read_products(spark, tables), "product").select(
        F.col("product_number").alias("product_id")
    )
    ratings = ratings.join(customers, "customer_id", "left_semi").join(products, "product_id", "left_semi")
    recommendations = recommend_unseen(stored(ratings, "ratings"), count=count)
    out = attach_entities(recommendations, read_customers(spark, tables), read_products(spark, tables))
    return out.select("customer_id", "product_id", "product_name", F.col("rank").cast("int"), "score")
