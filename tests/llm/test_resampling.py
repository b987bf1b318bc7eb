"""Resampling against a plain brute-force version. The texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm.resampling import SEPARATORS, kth_highest, resample
from tessera.llm.words import text_pieces

SCHEMA = "doc_id long, text string, weight double, score string, rank int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, target, percent, least_words, buckets):
    bucket = lambda word: zlib.crc32(word.encode()) % buckets
    s, t = (Counter(bucket(w) for text in texts for w in words(text)) for texts in ([d[1] for d in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    out = {}
    for doc_id, text in docs:
        found = words(text)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(w)) for w in found)
        out[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((i for i in out if out[i][0] >= least_words), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(eligible[: len(eligible) * percent // 100], 1):
        out[i][3] = rank
    return out


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_draw_equals_brute_force(spark, percent):
    rng = random.Random(2)
    vocabulary = ["Über", "it's", "x", "42", "naïve", "A" * 50, "the", "of", "日本", "end."]
    docs = [(i * 3, rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for i in range(150)]
    docs += [(1000, None), (1001, ""), (1002, "the " * 100_000)]
    target = ["the of THE", None, "naïve 42"]
    rows = [(i, text, 0.5, "s", 1) for i, text in docs]
    found = resample(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent, 5, buckets=50)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found.collect()} == expected(docs, target, percent, 5, 50)


def test_equal_rows_share_the_last_place_fairly(spark):
    rows = [(7, "a b c", 0.5, "s", 1)] * 9 + [(None, "a b c", 0.5, "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    ranks = [r["rank"] for r in resample(docs, docs, percent=50, least_words=1).collect()]
    assert len(ranks) == 10 and sorted(r for r in ranks if r) == [1, 2, 3, 4, 5]


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0


def test_kth_highest_of_ties_and_nulls(spark):
    values = [None, 3, 3, 3, 1, 9] * 20
    rows = spark.createDataFrame([(v,) for v in values], "v int")
    ordered = sorted(values, key=lambda v: -1 if v is None else v, reverse=True)
    for k in (1, 21, 80, 120):
        assert rows.limit(1).select(kth_highest(rows, F.struct("v"), k).alias("k")).first().k.v == ordered[k - 1]
    assert kth_highest(rows, F.struct("v"), 121) is None


def test_long_texts_come_in_pieces():
    texts = pa.array(["a b", None, "längere wörter " * 50, "c", "", "d" * 100])
    pieces = list(text_pieces(texts, SEPARATORS, size=40))
    joined = [""] * len(texts)
    for piece, first in pieces:
        for i, text in enumerate(piece.to_pylist()):
            joined[first + i] += text or ""
    assert joined == [t or "" for t in texts.to_pylist()]
    assert max(len(piece) and sum(len((t or "").encode()) for t in piece.to_pylist()) for piece, _ in pieces) <= 100
