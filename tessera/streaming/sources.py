"""Streaming reads of the signal collections and the run-to-end trigger."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.catalog import SourceSet
from tessera.sources.schemas import KINDS, SignalKind

STREAM_COLUMNS = ["kind", "doc_id", "customer_id", "product_id", "signal_id", "signal_value", "ts"]


def signal_stream(
    spark: SparkSession,
    tables: SourceSet | str,
    kinds: Sequence[SignalKind] = KINDS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The signal collections as one unbounded long table, tagged by kind, each read with
    its declared schema."""
    tables = SourceSet.coerce(tables)
    frames = []
    for kind in kinds:
        df = tables.signal(kind.name).read_stream(spark, kind.schema(metadata=True), max_files_per_trigger)
        frames.append(
            df.select(
                F.lit(kind.name).alias("kind"),
                F.col("_id").alias("doc_id"),
                "customer_id",
                "product_id",
                F.col(kind.id_field).alias("signal_id"),
                F.col(kind.value_field).alias("signal_value"),
                F.col("timestamp").alias("ts"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` to finish the data that
    was available, and raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
