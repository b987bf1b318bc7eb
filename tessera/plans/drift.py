"""Changes in the distribution of feature values between two periods, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import utc_day
from tessera.session import work_dir
from tessera.sinks.files import write_parquet
from tessera.sources.catalog import SourceSet
from tessera.sources.readers import read_signals
from tessera.sources.schemas import FEATURE

# Last UTC day of the data that the current model was trained on.
TRAINED_UNTIL = "2026-04-30"
# Size of a summary: ranks are right to well under 1%, also once many days are merged.
SKETCH_SIZE = 1_600
# Points per period at which the two distributions are compared.
STEPS = 400


def summarize_feature_days(spark: SparkSession, tables: SourceSet | str, output: str) -> str:
    """Store one summary per feature and UTC day under ``output``, replacing what is there.

    A summary is a quantile sketch of bounded size, combined on the map side, so a day's records are never
    gathered. Each document counts once; those without id, value or time are left out.
    """
    complete = " and ".join(f"{c} is not null" for c in (FEATURE.id_field, FEATURE.value_field, "timestamp"))
    docs = read_signals(spark, tables, FEATURE, where=complete).select("doc_id", "signal_id", "signal_value", "ts").dropDuplicates(["doc_id"])
    days = docs.groupBy(F.col("signal_id").alias("feature_id"), utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col("signal_value").cast("long"), SKETCH_SIZE).alias("summary")
    )
    return write_parquet(days, output)


def compare_periods(summaries: DataFrame, old_until: str) -> DataFrame:
    """Per feature the values, medians and the largest difference between the shares of values up to any
    number, for the days up to ``old_until`` and those after it; null where a period has no values."""
    is_old = F.col("day") <= F.lit(old_until).cast("date")
    merged = summaries.groupBy("feature_id").agg(*[
        total
        for name, inside in (("old", is_old), ("new", ~is_old))
        for total in (
            F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias(f"{name}_values"),
            F.kll_merge_agg_bigint(F.when(inside, F.col("summary")), SKETCH_SIZE).alias(name),
        )
    ])
    has = {name: F.col(f"{name}_values") > 0 for name in ("old", "new")}
    # The share of values up to v is the share of these quantiles up to v, to within one step.
    steps = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    values = merged.withColumns({f"{name}_steps": F.when(has[name], F.kll_sketch_get_quantile_bigint(name, steps)) for name in has})
    up_to = lambda name, v: F.size(F.filter(f"{name}_steps", lambda value: value <= v))
    gaps = F.transform(F.array_union("old_steps", "new_steps"), lambda v: F.abs(up_to("old", v) - up_to("new", v)))
    median = [F.when(has[name], F.kll_sketch_get_quantile_bigint(name, F.lit(0.5))).cast("int").alias(f"{name}_median") for name in has]
    drift = F.when(has["old"] & has["new"], F.array_max(gaps) / F.lit(float(STEPS)))
    return values.select("feature_id", "old_values", "new_values", *median, drift.alias("drift"))


def feature_drift(spark: SparkSession, tables: SourceSet | str, trained_until: str = TRAINED_UNTIL) -> DataFrame:
    """Which features changed since the last training run: everything later against everything up to then."""
    path = summarize_feature_days(spark, tables, work_dir(spark, "feature_days"))
    return compare_periods(spark.read.parquet(path), trained_until)
