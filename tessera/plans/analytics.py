"""Analytics over signals: approximate counts, value statistics, correlations, model checks,
label rates, interactions and coverage per entity.

Resolved cells (earliest pick) feed the statistics, so a value observed on several days counts
once. Approximate jobs use theta and quantile sketches, which merge partial
sketches per partition instead of shuffling the raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.keys import entity_number
from tessera.functions.times import utc_day
from tessera.operators.cells import PAIR_KEYS, distinct_documents, resolve_cells
from tessera.operators.sketches import approx_distinct
from tessera.plans.matrix import signal_records
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import (
    numbered_entities,
    read_all_signals,
    read_customers,
    read_edges,
    read_products,
    read_signals,
)
from tessera.sources.schemas import FEATURE, INFERENCE, LABEL, PURCHASE_LABEL_ID

# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.99)

# Products listed by top_products_by_pairs.
TOP_PRODUCTS = 20

# Scores at or above this threshold predict a purchase.
SCORE_THRESHOLD = 500

# Edge relations counted as their own columns.
EDGE_RELATIONS = ("purchased", "viewed", "returned")


def _cells(spark, tables, kinds, ids_by_kind=None):
    """Earliest-resolved cells of ``kinds``, optionally of some ids per kind only."""
    return resolve_cells(signal_records(spark, tables, kinds, ids_by_kind))


def approx_distinct_customers_per_product(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Estimated distinct customers with feature records, per product number."""
    records = signal_records(spark, tables, [FEATURE])
    return approx_distinct(records, ["product_id"], ["customer_id"], "customers")


def approx_feature_quantiles(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Approximate quartiles and 99th percentile of each listed feature's resolved values."""
    cells = _cells(spark, tables, [FEATURE], {FEATURE.name: list(FEATURE.listed_ids)})
    values = cells.where(F.col("signal_value").isNotNull())
    q = F.percentile_approx("signal_value", list(QUANTILES), QUANTILE_ACCURACY)
    stats = values.groupBy(F.col("signal_id").alias("feature_id")).agg(
        F.count(F.lit(1)).alias("value_count"), q.alias("q")
    )
    return stats.select(
        "feature_id", "value_count",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p99"))],
    )


def top_products_by_pairs(spark: SparkSession, tables: SourceSet | str, top: int = TOP_PRODUCTS) -> DataFrame:
    """The products reached by the most distinct customers across all signal kinds, with
    their share of all distinct pairs."""
    tables = SourceSet.coerce(tables)
    pairs = signal_records(spark, tables).select(*PAIR_KEYS).distinct()
    total = pairs.agg(F.count(F.lit(1))).scalar()
    per_product = pairs.groupBy(F.col("product_id").alias("product_number")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    products = numbered_entities(read_products(spark, tables), "product")
    ranked = per_product.join(products, "product_number").orderBy(F.desc("customers"), F.asc("product_id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("customers"), F.asc("product_id")))
    return ranked.select(
        rank.cast("int").alias("rank_no"), "product_id", "product_name",
        F.col("customers").cast("long"), (F.col("customers") / total).alias("share"),
    )


def _label_cells(spark, tables, label_id=PURCHASE_LABEL_ID):
    cells = _cells(spark, tables, [LABEL], {LABEL.name: [label_id]})
    return cells.where(F.col("signal_value").isNotNull()).select(*PAIR_KEYS, F.col("signal_value").alias("label"))


def feature_label_correlation(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Pearson correlation of each listed feature with the purchase label over pairs having
    both; null below two pairs or when either side is constant."""
    features = _cells(spark, tables, [FEATURE], {FEATURE.name: list(FEATURE.listed_ids)}).where(
        F.col("signal_value").isNotNull()
    )
    joined = features.join(_label_cells(spark, tables), PAIR_KEYS)
    x, y = F.col("signal_value").cast("double"), F.col("label").cast("double")
    stats = joined.groupBy(F.col("signal_id").alias("feature_id")).agg(
        F.count(F.lit(1)).alias("pairs"),
        # Pearson correlation from the same online moments as corr(), which raises on a
        # constant side under ANSI arithmetic; try_divide yields null there instead.
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("_corr"),
        F.min(x).alias("_xmin"), F.max(x).alias("_xmax"), F.min(y).alias("_ymin"), F.max(y).alias("_ymax"),
    )
    varies = (F.col("pairs") >= 2) & (F.col("_xmin") < F.col("_xmax")) & (F.col("_ymin") < F.col("_ymax"))
    return stats.select("feature_id", F.col("pairs").cast("long"), F.when(varies, F.col("_corr")).alias("correlation"))


def inference_label_agreement(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Stored inference scores against purchase labels of the same pairs: counts, class
    means, accuracy at the score threshold and the area under the ROC curve.

    All of it follows from counts per (id, score) and class. The AUC is exact: each positive
    is credited with the negatives scoring below it plus half the ties, using running sums
    over the score histogram instead of comparing pairs of examples.
    """
    scores = _cells(spark, tables, [INFERENCE], {INFERENCE.name: list(INFERENCE.listed_ids)}).where(
        F.col("signal_value").isNotNull()
    )
    labels = _label_cells(spark, tables).where(F.col("label").isin(0, 1))
    joined = scores.join(labels, PAIR_KEYS).select(
        F.col("signal_id").alias("inference_id"), F.col("signal_value").alias("score"), "label"
    )
    positive = F.col("label") == 1
    histogram = joined.groupBy("inference_id", "score").agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )
    below = Window.partitionBy("inference_id").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    credited = histogram.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    pos, neg, score = F.col("pos"), F.col("neg"), F.col("score").cast("long")
    right = F.when(score >= SCORE_THRESHOLD, pos).otherwise(neg)
    wins = F.sum(pos * (F.col("neg_below") + neg * 0.5))
    return credited.groupBy("inference_id").agg(
        F.sum(pos + neg).alias("pairs"),
        F.sum(pos).alias("positives"),
        F.try_divide(F.sum(score * pos), F.sum(pos)).alias("mean_score_pos"),
        F.try_divide(F.sum(score * neg), F.sum(neg)).alias("mean_score_neg"),
        (F.sum(right) / F.sum(pos + neg)).alias("accuracy"),
        F.try_divide(wins, F.sum(pos) * F.sum(neg)).alias("auc"),
    )


def edge_interaction_counts(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per (customer key, product key) of the edge collection: edges by relation and the
    latest edge time."""
    edges = read_edges(spark, tables)
    relation = F.col("relation")
    counts = [F.count_if(relation == r).alias(r) for r in EDGE_RELATIONS]
    other = F.count_if(relation.isNull() | ~relation.isin(*EDGE_RELATIONS)).alias("other_edges")
    return edges.groupBy(*PAIR_KEYS).agg(*counts, other, F.max("created_at").alias("last_at"))


def label_delay(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Hours from a pair's first feature record to its first label record."""
    records = signal_records(spark, tables, [FEATURE, LABEL]).where(F.col("ts").isNotNull())
    firsts = records.groupBy(*PAIR_KEYS).agg(
        F.min(F.when(F.col("kind") == "feature", F.col("ts"))).alias("first_feature_ts"),
        F.min(F.when(F.col("kind") == "label", F.col("ts"))).alias("first_label_ts"),
    )
    both = firsts.where(F.col("first_feature_ts").isNotNull() & F.col("first_label_ts").isNotNull())
    hours = (F.unix_micros("first_label_ts") - F.unix_micros("first_feature_ts")) / F.lit(3_600_000_000.0)
    return both.withColumn("delay_hours", hours)


def daily_inference_scores(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per inference id and UTC day: documents, null values, mean and sample deviation."""
    docs = distinct_documents(
        read_signals(spark, tables, INFERENCE).where(F.col("signal_id").isNotNull() & F.col("ts").isNotNull())
    )
    value = F.col("signal_value").cast("double")
    return docs.groupBy(F.col("signal_id").alias("inference_id"), utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("signal_value").isNull()).alias("null_values"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
    )


def daily_label_rate(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per UTC day: purchase-label documents, positives and the positive rate."""
    docs = distinct_documents(
        read_signals(spark, tables, LABEL).where(
            (F.col("signal_id") == PURCHASE_LABEL_ID) & F.col("ts").isNotNull() & F.col("signal_value").isin(0, 1)
        )
    )
    return docs.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("signal_value") == 1).alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("documents"))


def approx_daily_active_pairs(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Estimated distinct active pairs per kind and UTC day."""
    records = read_all_signals(spark, tables).where(
        F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("ts").isNotNull()
    )
    days = records.withColumn("day", utc_day("ts"))
    return approx_distinct(days, ["kind", "day"], ["customer_id", "product_id"], "pairs")


def product_pair_coverage(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per product: customers with features, customers with a resolved purchase label, and
    how often that label is positive."""
    tables = SourceSet.coerce(tables)
    feature_pairs = signal_records(spark, tables, [FEATURE]).select(*PAIR_KEYS).distinct()
    with_features = feature_pairs.groupBy(F.col("product_id").alias("product_number")).agg(
        F.count(F.lit(1)).alias("feature_customers")
    )
    labels = _label_cells(spark, tables).groupBy(F.col("product_id").alias("product_number")).agg(
        F.count(F.lit(1)).alias("labelled_customers"), F.count_if(F.col("label") == 1).alias("positives")
    )
    products = _numbered_left(read_products(spark, tables), "product")
    joined = products.join(with_features, "product_number", "left").join(labels, "product_number", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "product_id",
        F.coalesce(F.col("feature_customers"), zero).alias("feature_customers"),
        F.coalesce(F.col("labelled_customers"), zero).alias("labelled_customers"),
        F.coalesce(F.col("positives"), zero).alias("positives"),
        F.when(F.col("labelled_customers") > 0, F.col("positives") / F.col("labelled_customers")).alias(
            "positive_rate"
        ),
    )


def _numbered_left(entities: DataFrame, role: str) -> DataFrame:
    """All entities, with ``<role>_number`` null where the key spells no integer."""
    return entities.withColumn(f"{role}_number", entity_number(f"{role}_id"))


def customer_activity(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per customer: distinct products and cells across all kinds, and the time span."""
    tables = SourceSet.coerce(tables)
    records = signal_records(spark, tables)
    per_cell = records.groupBy("customer_id", "kind", "product_id", "signal_id").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    per_pair = per_cell.groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("_cells"), F.min("_first").alias("_first"), F.max("_last").alias("_last")
    )
    per_customer = per_pair.groupBy(F.col("customer_id").alias("customer_number")).agg(
        F.count(F.lit(1)).alias("products"), F.sum("_cells").alias("cells"),
        F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"),
    )
    customers = _numbered_left(read_customers(spark, tables), "customer")
    joined = customers.join(per_customer, "customer_number", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("products"), zero).alias("products"),
        F.coalesce(F.col("cells").cast("long"), zero).alias("cells"),
        "first_ts", "last_ts",
    )


def label_balance(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per label id and resolved value (null as its own class): cells and share."""
    cells = _cells(spark, tables, [LABEL])
    counts = cells.groupBy(F.col("signal_id").alias("label_id"), F.col("signal_value").alias("label_value")).agg(
        F.count(F.lit(1)).alias("cells")
    )
    # One row per (label id, value): the window spans a label id's distinct values only.
    total = F.sum("cells").over(Window.partitionBy("label_id"))
    return counts.withColumn("share", F.col("cells") / total)


def feature_value_stats(spark: SparkSession, tables: SourceSet | str) -> DataFrame:
    """Per listed feature: cells, null cells, range, mean and sample deviation of resolved
    values."""
    cells = _cells(spark, tables, [FEATURE], {FEATURE.name: list(FEATURE.listed_ids)})
    value = F.col("signal_value")
    return cells.groupBy(F.col("signal_id").alias("feature_id")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(value.isNull()).alias("null_cells"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value.cast("double")).alias("mean"),
        F.stddev_samp(value.cast("double")).alias("stddev"),
    )
