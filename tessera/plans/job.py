"""The matrix job: settings naming the sources and the output folder, run as one Spark job.

Run from the command line::

    python -m tessera.plans.job --tables /data/retail --output /data/matrix
    python -m tessera.plans.job --settings job.json

A settings file is JSON: ``{"tables": "<folder>", "output": "<folder>", "pick": "earliest"}``,
or per-collection sources under ``"sources"`` (``{"features": {"format": "mongodb",
"options": {...}}, ...}``). The matrix is written as one Parquet folder that replaces
earlier output.
"""

from __future__ import annotations

import argparse
import json
from dataclasses import MISSING, dataclass, fields

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.picks import PICKS
from tessera.plans.matrix import build_training_matrix
from tessera.sinks.files import write_parquet
from tessera.sources.catalog import TABLE_NAMES, Source, SourceSet


@dataclass(frozen=True)
class MatrixJobSettings:
    sources: SourceSet
    output: str
    pick: str = "earliest"
    compression: str | None = None
    as_of: str | None = None

    @classmethod
    def from_dict(cls, raw: dict) -> "MatrixJobSettings":
        if "sources" in raw:
            base = SourceSet.from_folder(raw["tables"]) if raw.get("tables") else None
            given = {name: Source(**spec) for name, spec in raw["sources"].items()}
            missing = [f.name for f in fields(SourceSet) if f.default is MISSING and f.name not in given and base is None]
            if missing:
                raise ValueError(f"settings name no source for {missing}")
            sources = SourceSet(**{n: given.get(n, getattr(base, n) if base else None) for n in TABLE_NAMES})
        else:
            sources = SourceSet.from_folder(raw["tables"])
        pick = raw.get("pick", "earliest")
        if pick not in PICKS:
            raise ValueError(f"pick must be one of {PICKS}, got {pick!r}")
        return cls(
            sources=sources,
            output=raw["output"],
            pick=pick,
            compression=raw.get("compression"),
            as_of=raw.get("as_of"),
        )


@dataclass(frozen=True)
class MatrixJobResult:
    """Where the matrix was written and how many rows it has, counted during the write."""

    output: str
    rows: int


def run_matrix_job(spark: SparkSession, settings: MatrixJobSettings) -> MatrixJobResult:
    """Build the training matrix from the settings' sources and write it. The row count is
    observed while the rows are written, so reporting it costs no second pass."""
    matrix = build_training_matrix(spark, settings.sources, pick=settings.pick, as_of=settings.as_of)
    observation = Observation("training_matrix")
    observed = matrix.observe(observation, F.count(F.lit(1)).alias("rows"))
    path = write_parquet(observed, settings.output, mode="overwrite", compression=settings.compression)
    return MatrixJobResult(path, int(observation.get["rows"]))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build the training matrix and write it as Parquet.")
    parser.add_argument("--settings", help="JSON settings file")
    parser.add_argument("--tables", help="folder holding the collections as <table>.parquet")
    parser.add_argument("--output", help="output folder, replaced on each run")
    parser.add_argument("--pick", default="earliest", choices=list(PICKS))
    parser.add_argument("--as-of", help="use only records stamped at or before this UTC time")
    args = parser.parse_args(argv)
    if args.settings:
        with open(args.settings, encoding="utf-8") as fh:
            settings = MatrixJobSettings.from_dict(json.load(fh))
    elif args.tables and args.output:
        settings = MatrixJobSettings.from_dict(
            {"tables": args.tables, "output": args.output, "pick": args.pick, "as_of": args.as_of}
        )
    else:
        parser.error("give --settings, or --tables and --output")
    from tessera.session import build_session

    spark = build_session(app_name="tessera-matrix")
    result = run_matrix_job(spark, settings)
    print(f"{result.rows} rows written to {result.output}")


if __name__ == "__main__":
    main()
