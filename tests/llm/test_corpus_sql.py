"""Jobs whose result SQL can state return exactly its rows, over whole generated tables."""

import duckdb
import pytest

from datasets import tables
from rowcompare import assert_same_rows
from tessera.llm import jobs


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["repeated_passages", "url_verdicts"])
def test_job_matches_reference_sql(spark, dataset, name):
    folder = tables(dataset)
    con = duckdb.connect()
    for table in ("documents", "pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows([tuple(r) for r in found], con.execute(jobs.reference_sql(name)).fetchall())
