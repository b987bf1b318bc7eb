"""The corpus pipeline end to end on generated documents and on an empty table."""

import pytest

import corpus_pipeline
from datasets import tables
from tessera.llm.words import WORD_PATTERN


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    docs = spark.read.parquet(f"{tables('odd')}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tables("odd")).checkpoint()
        assert docs.schema.simpleString() == before.schema.simpleString()
        assert docs.count() > 0
    words = docs.selectExpr(f"sum(regexp_count(text, r'{WORD_PATTERN}')) as n").first().n
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables("odd"))
    assert packed.selectExpr("sum(n_words) as n").first().n == words


def test_whole_run(spark):
    result = corpus_pipeline.run(spark, tables("sf0.001"))
    assert result.where("n_words > length").count() == 0 < result.count()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_an_empty_table_passes_every_stage(spark, stage):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long, accepted string")
    assert stage(spark, docs, "").count() == 0
