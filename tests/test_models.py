"""Models: the purchase classifier ranks held-out purchases well, scoring covers exactly the
unlabelled pairs, and recommendations are unseen products, ten per customer at most."""

import pytest
from pyspark.sql import functions as F

from datasets import tables
from tessera.plans import models
from tessera.plans.matrix import build_training_matrix


def auc(rows):
    pos = [p for label, p in rows if label == 1]
    neg = [p for label, p in rows if label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_classifier_quality_on_held_out_rows(spark, scale):
    rows = models.train_purchase_classifier(spark, tables(scale)).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(int(r.customer_id) % 5 == 0 for r in rows)
    assert auc([(r.label, r.probability) for r in rows]) >= 0.75


def test_scoring_covers_unlabelled_pairs(spark):
    folder = tables("sf0.01")
    scored = models.score_unlabelled_pairs(spark, folder)
    matrix = build_training_matrix(spark, folder)
    feature_cols = [c for c in matrix.columns if c.startswith("feature_")]
    has_feature = F.greatest(*[F.col(c).isNotNull().cast("int") for c in feature_cols]) == 1
    expected = matrix.where(has_feature & F.col("label_310").isNull() & F.col("label_311").isNull())
    assert {(r.customer_id, r.product_id) for r in scored.collect()} == {
        (r.customer_id, r.product_id) for r in expected.collect()
    }


def test_recommendations_are_unseen(spark):
    folder = tables("sf0.001")
    recs = models.als_product_recommendations(spark, folder).collect()
    assert recs
    seen = {
        (r.customer_id, r.product_id)
        for r in spark.read.parquet(f"{folder}/feature_signals.parquet").select("customer_id", "product_id").collect()
    }
    per_customer = {}
    for r in recs:
        assert (int(r.customer_id), int(r.product_id)) not in seen
        per_customer.setdefault(r.customer_id, []).append(r.rank)
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10 for ranks in per_customer.values())


def test_unseen_top_equals_brute_force_over_the_factors(spark):
    from tessera.operators.cells import resolve_cells
    from tessera.operators.models import fit_recommender, implicit_ratings, unseen_top
    from tessera.plans.matrix import signal_records

    ratings = implicit_ratings(resolve_cells(signal_records(spark, tables("sf0.001"))))
    model = fit_recommender(ratings, iterations=5)
    ours = {}
    for r in unseen_top(model, ratings).collect():
        ours.setdefault(r.customer_id, []).append((r.rank, r.product_id, r.score))
    users = model.userFactors.withColumnRenamed("id", "customer_id").withColumnRenamed("features", "u")
    items = model.itemFactors.withColumnRenamed("id", "product_id").withColumnRenamed("features", "v")
    # Every customer against every product: the brute force the job avoids.
    scored = users.crossJoin(items).select(
        "customer_id", "product_id",
        F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x).alias("score"),
    ).join(ratings.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    best = {}
    for r in scored.collect():
        best.setdefault(r.customer_id, []).append((r.score, r.product_id))
    assert set(ours) == {c for c, s in best.items() if s}
    for customer, recs in ours.items():
        expected = sorted(best[customer], key=lambda t: (-t[0], t[1]))[: len(recs)]
        assert len(recs) == min(10, len(best[customer]))
        got_scores = [score for _, _, score in sorted(recs)]
        assert all(abs(a - b[0]) < 1e-4 for a, b in zip(got_scores, expected))
