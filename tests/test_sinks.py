"""Sinks: CSV round trips awkward text exactly; save modes behave as Spark defines them."""

import os
import tempfile

import pytest

from tessera.plans.io import _digest
from tessera.sinks.files import read_csv_text, write_csv, write_parquet


def test_csv_round_trip_keeps_text_exact(spark):
    # Made-up names covering separators, quotes, tabs, line breaks, outer blanks and non-ASCII.
    names = ["plain", "a,b", 'say "hi"', "tab\there", "two\nlines", "  padded  ", "", None, "Zoë Ünal", "Жанна", "王芳",
             "back\\slash", '"', "\\N-like"]
    df = spark.createDataFrame([(str(i), n, i) for i, n in enumerate(names)], "id string, name string, n int")
    path = write_csv(df, os.path.join(tempfile.mkdtemp(), "out"))
    back = {r.id: (r.name, r.n) for r in read_csv_text(spark, path, df.columns).collect()}
    assert back == {str(i): (n, str(i)) for i, n in enumerate(names)}


def test_save_modes(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    path = os.path.join(tempfile.mkdtemp(), "t")
    write_parquet(df, path, mode="overwrite")
    write_parquet(df, path, mode="append")
    assert spark.read.parquet(path).count() == 4
    write_parquet(df, path, mode="ignore")
    assert spark.read.parquet(path).count() == 4
    with pytest.raises(Exception):
        write_parquet(df, path, mode="error")
    write_parquet(df, path, mode="overwrite")
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(ValueError):
        write_parquet(df, path, mode="sideways")


def test_digest_tells_row_multisets_apart(spark):
    digest = lambda rows: _digest(spark.createDataFrame(rows, "a int, b int"))
    rows = [(1, None), (2, 3), (2, 3), (None, None)]
    assert digest(rows) == digest(rows[::-1])
    assert digest(rows)[0] == 4 and digest([]) == digest([])
    for other in (rows[1:], rows + rows[:1], [(None, 1), *rows[1:]], [(1, None), (2, 3), (1, None), (None, None)], [(1, 0), *rows[1:]]):
        assert digest(other) != digest(rows)
