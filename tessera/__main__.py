"""Run any job from the command line and write its result as Parquet.

    python -m tessera audit.validate_entities --tables /data/retail --output /data/out/entities
    python -m tessera training.training_matrix_latest --tables /data/retail --output /data/out/latest

The job is ``<module>.<function>`` in ``tessera.plans``: a function taking a session and the
folder holding the collections as ``<table>.parquet``.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session
from tessera.sinks.files import write_parquet


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit("name the job as <module>.<function>, e.g. audit.validate_entities")
    module = importlib.import_module(f"tessera.plans.{module_name}")
    function = getattr(module, function_name, None)
    if function is None or not callable(function):
        raise SystemExit(f"no job {function_name} in tessera.plans.{module_name}")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run a job and write its result.")
    parser.add_argument("job", help="<module>.<function> in tessera.plans")
    parser.add_argument("--tables", required=True, help="folder holding the collections as <table>.parquet")
    parser.add_argument("--output", required=True, help="Parquet folder for the result, replaced on each run")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(app_name=f"tessera-{args.job}")
    print(write_parquet(job(spark, args.tables), args.output))


if __name__ == "__main__":
    main()
