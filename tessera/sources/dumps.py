"""Document-store dumps in extended JSON: ids wrapped as ``{"$oid": ...}`` and dates as
``{"$date": "<ISO-8601>"}``.

A dump is either JSON arrays spanning many lines (one array per file, the usual export) or
JSON Lines (one document per line). Arrays cannot be split inside a file, so large dumps
should be many files; JSON Lines files split freely. Malformed documents fail the read
instead of turning into rows of nulls.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.catalog import Source
from tessera.sources.schemas import KIND_BY_NAME, SignalKind

LAYOUTS = ("array", "lines")


def dump_schema(kind: SignalKind) -> T.StructType:
    """Declared fields of one kind's documents as they appear in a dump."""
    fields = [
        T.StructField("_id", T.StructType([T.StructField("$oid", T.StringType())])),
        T.StructField("record_key", T.StringType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField(kind.id_field, T.IntegerType()),
        T.StructField(kind.value_field, T.IntegerType()),
        T.StructField("quantity", T.StringType()),
    ]
    if kind.has_window_type:
        fields.append(T.StructField("window_type", T.StringType()))
    fields.append(T.StructField("timestamp", T.StructType([T.StructField("$date", T.TimestampType())])))
    return T.StructType(fields)


def read_signal_dump(
    spark: SparkSession,
    path: str,
    kind: SignalKind | str,
    layout: str = "array",
    fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Typed signal documents from a dump folder or file: ``doc_id, record_key, customer_id,
    product_id, <kind>_id, <kind>_value, quantity, ts`` (plus ``window_type`` for features).
    Repeated documents give repeated rows. ``fields`` maps declared names to the names the dump uses
    where these differ, such as ``{"customer_id": "1"}``."""
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    kind = KIND_BY_NAME[kind] if isinstance(kind, str) else kind
    source = Source(fields=fields or {})
    reader = spark.read.schema(source.stored_schema(dump_schema(kind))).option("mode", "FAILFAST").option(
        "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSS][XXX]"
    )
    if layout == "array":
        reader = reader.option("multiLine", "true")
    df = reader.json(path).withColumnsRenamed({stored: name for name, stored in source.fields.items()})
    columns = [
        F.col("_id.$oid").alias("doc_id"), "record_key", "customer_id", "product_id",
        kind.id_field, kind.value_field, "quantity",
    ]
    if kind.has_window_type:
        columns.append("window_type")
    return df.select(*columns, F.col("timestamp.$date").alias("ts"))


@dataclass(frozen=True)
class SignalDump(Source):
    """A dump of one kind's signals as a source of the matrix jobs, e.g.
    ``SignalDump(path=folder, kind="label", fields={"customer_id": "1", "product_id": "2"})``."""

    kind: str = ""
    layout: str = "array"

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        signals = read_signal_dump(spark, self.path, self.kind, self.layout, self.fields)
        return signals.withColumnsRenamed({"doc_id": "_id", "ts": "timestamp"}).select(*schema.names)
