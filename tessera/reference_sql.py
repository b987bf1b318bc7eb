"""Reference SQL for the jobs whose result is fully determined, kept beside each job as
``tessera/plans/<job>.sql``.

Each statement is standard SQL over the collections registered as views under their table
names (``retail_customer``, ``feature_signals``, ...), written for an embedded SQL engine
such as DuckDB. Tests run a job and its statement over the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources

# Tables the statements read, by view name.
TABLES = (
    "retail_customer",
    "retail_product",
    "feature_signals",
    "inference_signals",
    "label_signals",
    "customer_product_edge",
    "model_design",
    "signal_delivery",
)


def statement_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files("tessera.plans")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference statement of job ``name``."""
    return resources.files("tessera.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
