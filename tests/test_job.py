"""The matrix job runs from settings naming its sources and output, and replaces earlier
output on a rerun."""

import json
import os
import tempfile

from datasets import tables
from tessera.plans.job import MatrixJobSettings, run_matrix_job
from tessera.plans.matrix import build_training_matrix
from tessera.sources.readers import conform
from tessera.sources.schemas import ENTITY_SCHEMA


def test_settings_file_names_sources_and_output(spark):
    folder = tables("sf0.001")
    out = os.path.join(tempfile.mkdtemp(), "matrix")
    settings_file = os.path.join(tempfile.mkdtemp(), "job.json")
    with open(settings_file, "w", encoding="utf-8") as fh:
        json.dump({
            "output": out,
            "sources": {
                name: {"format": "parquet", "path": f"{folder}/{table}.parquet"}
                for name, table in [("customers", "retail_customer"), ("products", "retail_product"),
                                    ("features", "feature_signals"), ("inferences", "inference_signals"),
                                    ("labels", "label_signals")]
            },
        }, fh)
    with open(settings_file, encoding="utf-8") as fh:
        settings = MatrixJobSettings.from_dict(json.load(fh))
    run_matrix_job(spark, settings)
    result = run_matrix_job(spark, settings)
    written = spark.read.parquet(out)
    assert result.output == out and result.rows == written.count()
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, build_training_matrix(spark, folder).collect()))


def test_conform_keeps_declared_fields(spark):
    df = spark.createDataFrame([(1, "a", "x")], "_key int, name string, extra string")
    out = conform(df, ENTITY_SCHEMA)
    assert out.columns == ["_key", "name"]
    assert out.first()._key == "1"


def test_store_sources_carry_every_option_and_hide_them():
    from tessera.sources.catalog import Source

    # Made-up connection settings for the test.
    arango = Source.graph_store(["h1:8529", "h2:8529"], "retail", "retail_customer", user="u", password="secret",
                                ssl=True, **{"ssl.cert.value": "CERT"})
    assert arango.options["endpoints"] == "h1:8529,h2:8529"
    assert arango.options["ssl.cert.value"] == "CERT" and arango.options["user"] == "u"
    assert "secret" not in repr(arango)
    mongo = Source.document_store("mongodb://h:27017", "feature-repo", "customer_product", pipeline='[{"$match": {}}]')
    assert mongo.format == "mongodb" and mongo.options["aggregation.pipeline"] == '[{"$match": {}}]'


def test_command_line_runs_a_named_job(spark):
    from tessera.__main__ import main, resolve
    from tessera.plans import audit

    assert resolve("audit.validate_entities") is audit.validate_entities
    out = os.path.join(tempfile.mkdtemp(), "entities")
    main(["audit.validate_entities", "--tables", tables("sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns == ["entity", "key", "problem"]


def test_settings_reject_an_unknown_pick():
    import pytest

    with pytest.raises(ValueError):
        MatrixJobSettings.from_dict({"tables": "/nowhere", "output": "/nowhere/out", "pick": "median"})
