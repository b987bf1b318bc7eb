"""Sinks: Parquet and CSV writers."""

from tessera.sinks.files import (
    CSV_NULL,
    PARQUET_CODECS,
    SAVE_MODES,
    read_csv_text,
    write_csv,
    write_parquet,
)

__all__ = ["CSV_NULL", "PARQUET_CODECS", "SAVE_MODES", "read_csv_text", "write_csv", "write_parquet"]
