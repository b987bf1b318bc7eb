"""The signals-first matrix equals the brute-force plan: every customer crossed with every
product, each kind's pivot left-joined on, rows without any value dropped."""

from functools import reduce

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tables import write_tables
from tessera.operators.pivot import listed_columns
from tessera.plans.matrix import build_training_matrix, signal_records
from tessera.operators.cells import resolve_cells
from tessera.sources.readers import read_customers, read_products
from tessera.sources.schemas import KINDS

KEYS = st.sampled_from(["1", "2", "02", "3", "x", " 4 "])
NUMS = st.one_of(st.none(), st.integers(1, 5))
SIGNAL = st.tuples(
    st.sampled_from(["feature", "inference", "label"]), NUMS, NUMS,
    st.sampled_from([110, 111, 210, 310, 311, 999, None]),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from(["2024-01-01", "2024-01-02", "2024-01-03"])),
)


def brute_force(spark, folder, pick):
    customers = read_customers(spark, folder).withColumn("_c", F.trim("customer_id").try_cast("int"))
    products = read_products(spark, folder).withColumn("_p", F.trim("product_id").try_cast("int"))
    grid = customers.crossJoin(products)
    cells = resolve_cells(signal_records(spark, folder), pick)
    out = grid
    names = []
    for kind in KINDS:
        cols = listed_columns([kind])
        names += [n for _, _, n in cols]
        wide = cells.where(F.col("kind") == kind.name).groupBy("customer_id", "product_id").agg(
            *[F.max(F.when(F.col("signal_id") == i, F.col("signal_value"))).alias(n) for _, i, n in cols]
        ).withColumnsRenamed({"customer_id": "_wc", "product_id": "_wp"})
        out = out.join(wide, (out["_c"] == wide["_wc"]) & (out["_p"] == wide["_wp"]), "left").drop("_wc", "_wp")
    keep = reduce(lambda a, b: a | b, [F.col(n).isNotNull() for n in names])
    return out.where(keep).select("customer_id", "customer_name", "product_id", "product_name", *names)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    customers=st.lists(KEYS, max_size=4, unique=True),
    products=st.lists(st.sampled_from(["1", "2", "5", "z"]), max_size=3, unique=True),
    signals=st.lists(SIGNAL, max_size=25),
    pick=st.sampled_from(["earliest", "latest"]),
)
def test_sparse_plan_equals_grid_plan(spark, customers, products, signals, pick):
    folder = write_tables(spark, [(k, f"n{k}") for k in customers], [(k, f"p{k}") for k in products], signals)
    fast = sorted(map(tuple, build_training_matrix(spark, folder, pick=pick).collect()), key=repr)
    slow = sorted(map(tuple, brute_force(spark, folder, pick).collect()), key=repr)
    assert fast == slow
