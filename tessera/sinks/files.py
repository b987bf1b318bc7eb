"""File sinks: Parquet with any save mode and codec, and CSV that round-trips text exactly.

Writes go through Spark's file committer: task outputs are staged and only moved into the
folder when the whole job commits, after which Spark writes ``_SUCCESS``. Overwrite replaces
the folder's earlier content, so rerunning a stopped job leaves one complete output and never
a mix of two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# Parquet codecs the runtime ships; lzo and brotli need codec classes that are not bundled.
PARQUET_CODECS = ("none", "uncompressed", "snappy", "gzip", "lz4", "zstd")

# Marker written for null in CSV, so that an empty string and null stay distinct.
CSV_NULL = "\\N"

# CSV options shared by writer and reader: RFC 4180 quoting (a quote inside a value is
# doubled), values kept with their outer blanks, records allowed to span lines.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    compression: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as one Parquet folder and return the path."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV files with a header row and ``\\N`` for null."""
    writer = df.write.mode(mode).options(**_CSV_OPTIONS, emptyValue='""', escapeQuotes="true")
    writer.csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder written by ``write_csv`` back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST", enforceSchema="false")
        .csv(path)
    )
