"""Models trained on the training matrix with Spark MLlib.

The purchase classifier is a regularised logistic regression over the feature columns,
which it standardises itself. A missing feature is encoded as a zero plus a missing-indicator column, so absence
carries its own weight. Training is a few distributed aggregation passes per iteration, so it
scales with the number of examples without collecting them. Product recommendations come
from implicit-feedback ALS over the customer-product signal matrix.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import entity_number
from tessera.operators.best_scored import best_scored
from tessera.sources.schemas import FEATURE

# Examples whose customer number is divisible by this are held out of training.
HOLDOUT_MODULUS = 5

# Regularisation of the purchase classifier and the seed of the recommender.
REGULARISATION = 0.01
SEED = 7


def feature_inputs(matrix: DataFrame, features: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Matrix rows with model inputs: each feature filled with 0 and a ``<feature>_missing``
    indicator. Returns the rows and the input column names."""
    features = FEATURE.column_names() if features is None else features
    filled = {f"_in_{c}": F.coalesce(F.col(c), F.lit(0)).cast("double") for c in features}
    missing = {f"_in_{c}_missing": F.col(c).isNull().cast("double") for c in features}
    return matrix.withColumns({**filled, **missing}), [*filled, *missing]


def is_held_out(customer_key: str = "customer_id") -> F.Column:
    """True for examples whose customer key, read as an integer, is divisible by 5."""
    return (entity_number(customer_key) % HOLDOUT_MODULUS) == 0


def purchase_examples(matrix: DataFrame, label: str = "label_310") -> DataFrame:
    """Matrix rows whose purchase label is 0 or 1, with the label as ``label``."""
    return matrix.where(F.col(label).isin(0, 1)).withColumn("label", F.col(label).cast("int"))


def train_purchase_classifier(examples: DataFrame) -> PipelineModel:
    """Fit the classifier on ``examples`` (matrix rows with a 0/1 ``label``)."""
    rows, inputs = feature_inputs(examples)
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="keep")
    classifier = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=REGULARISATION)
    pipeline = Pipeline(stages=[assembler, classifier])
    return pipeline.fit(rows.withColumn("_label", F.col("label").cast("double")))


def saved_classifier(model: PipelineModel, path: str) -> PipelineModel:
    """The model, saved at ``path`` and loaded. A fresh model carries its training summary and with it the
    session, which cannot be sent to tasks once rows were observed in it; a loaded one has neither."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def purchase_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability``, the model's probability of a purchase."""
    prepared, _ = feature_inputs(rows)
    scored = model.transform(prepared)
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("probability"))


def implicit_ratings(cells: DataFrame, purchase_label_id: int = 310) -> DataFrame:
    """Implicit feedback per (customer number, product number): one unit per resolved cell of
    any kind plus a strong unit for a purchase label of 1."""
    purchase = (F.col("kind") == "label") & (F.col("signal_id") == purchase_label_id) & (F.col("signal_value") == 1)
    return cells.groupBy("customer_id", "product_id").agg(
        (F.count(F.lit(1)) + F.lit(10) * F.count_if(purchase)).cast("float").alias("rating")
    )


def fit_recommender(ratings: DataFrame, rank: int = 16, iterations: int = 20, checkpoint_interval: int = 5):
    """Implicit-feedback ALS over ``customer_id, product_id, rating``. Lineage is cut every
    ``checkpoint_interval`` iterations through the session's checkpoint folder."""
    als = ALS(
        userCol="customer_id", itemCol="product_id", ratingCol="rating", implicitPrefs=True,
        rank=rank, maxIter=iterations, regParam=0.05, alpha=2.0, seed=SEED,
        checkpointInterval=checkpoint_interval, coldStartStrategy="drop",
    )
    return als.fit(ratings)


def candidates(model, ratings: DataFrame, count: int = 10) -> DataFrame:
    """Enough top products of each customer that ``count`` remain once the seen ones are removed.

    How many depends on the products that this customer has seen, rounded up to a power of two so that
    customers fall into few groups. A very busy customer does not make all others' lists longer.
    """
    seen = F.pow(F.lit(2), F.ceil(F.log2(F.count(F.lit(1)))))
    wanted = ratings.groupBy(F.col("customer_id").alias("id")).agg((count + seen).cast("int").alias("wanted"))
    return best_scored(model.userFactors.join(wanted, "id"), model.itemFactors, model.rank)


def unseen_top(model, ratings: DataFrame, count: int = 10) -> DataFrame:
    """Top ``count`` products per customer that the customer has no rating for, as if every
    unseen product were scored."""
    unseen = candidates(model, ratings, count).join(ratings.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("product_id"))
    return unseen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def recommend_unseen(ratings: DataFrame, count: int = 10, **fit_options) -> DataFrame:
    """Fit the recommender on ``ratings`` and return each customer's top unseen products."""
    return unseen_top(fit_recommender(ratings, **fit_options), ratings, count)
