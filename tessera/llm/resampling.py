"""Importance resampling: draw the documents that look most like a target collection.

Words are hashed to buckets. A bucket's gain is the log ratio of its share in the target to its share
in the corpus, and a document's weight is the sum of its words' gains, read from one array. Adding
Gumbel noise to the weights and taking the highest scores samples without replacement in proportion
to the exponential of the weight.

The lowest score still drawn is found by quickselect: random keys split the documents, exact counts say
which part holds it, and the search goes on there. Only the documents drawn are then sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordered import in_ranges, running, stored
from tessera.llm.words import split_words, text_pieces

BUCKETS = 10_000
PIVOTS = 16
LONG_WORD = 32
# Everything in ASCII but digits and lower-case letters; upper case is lowered before the split.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isdigit() and not chr(b).islower())
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def word_buckets(text: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word (the CRC-32 of its bytes) and the row it belongs to."""
    lowered = text.cast(pa.large_string())
    raw = lowered.buffers()[2]
    if raw is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data = pa.py_buffer(_LOWER[np.frombuffer(raw, np.uint8)])
    lowered = pa.Array.from_buffers(pa.large_string(), len(lowered), [lowered.buffers()[0], lowered.buffers()[1], data], offset=lowered.offset)
    words = split_words(lowered, SEPARATORS)
    length = words.end - words.start
    crc = np.full(len(length), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(length <= LONG_WORD)
    for i in range(LONG_WORD):
        left = left[length[left] > i]
        if not len(left):
            break
        crc[left] = _CRC[(crc[left] ^ words.data[words.start[left] + i]) & 0xFF] ^ (crc[left] >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(length > LONG_WORD):
        crc[i] = zlib.crc32(words.data[words.start[i] : words.end[i]])
    return crc.astype(np.int64) % buckets, words.row


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall in each bucket; each task sends one count per bucket it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece, _ in text_pieces(batch["text"], SEPARATORS):
                total += np.bincount(word_buckets(piece, buckets)[0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.record_batch([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (words of the whole text) and ``weight`` (the sum of their gains)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weight = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for piece, first in text_pieces(batch["text"], SEPARATORS):
                bucket, row = word_buckets(piece, len(shared.value))
                np.add.at(features, row + first, 1)
                np.add.at(weight, row + first, shared.value[bucket])
            yield pa.record_batch([batch["doc_id"], pa.array(features), pa.array(weight)], names=["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add_up, "doc_id long, n_features long, weight long")


def kth_highest(rows: DataFrame, key: Column, k: int) -> Column | None:
    """The ``k``-th highest ``key`` (a struct) of ``rows`` as a literal, or null if there are fewer rows.

    Each pass draws random keys among those still in question and counts exactly how many rows lie above
    and at each of them.
    """
    fields = rows.select(key.alias("key")).schema["key"].dataType
    literal = lambda found: F.struct(*[F.lit(found[f.name]).cast(f.dataType).alias(f.name) for f in fields])
    left = rows.select(key.alias("key"))
    while k > 0:
        drawn = left.orderBy(F.rand()).limit(PIVOTS).distinct().collect()
        if not drawn:
            return None
        pivots = sorted((row["key"] for row in drawn), key=lambda p: [(v is not None, v) for v in p], reverse=True)
        above = [F.count_if(F.col("key") > literal(p)).alias(f"above{i}") for i, p in enumerate(pivots)]
        equal = [F.count_if(F.col("key") == literal(p)).alias(f"equal{i}") for i, p in enumerate(pivots)]
        counts = left.agg(F.count(F.lit(1)).alias("n"), *above, *equal).first()
        if counts["n"] < k:
            return None
        lower = next((i for i in range(len(pivots)) if counts[f"above{i}"] + counts[f"equal{i}"] >= k), len(pivots))
        if lower < len(pivots):
            if counts[f"above{lower}"] < k:
                return literal(pivots[lower])
            left = left.where(F.col("key") > literal(pivots[lower]))
        if lower:
            left = left.where(F.col("key") < literal(pivots[lower - 1]))
            k -= counts[f"above{lower - 1}"] + counts[f"equal{lower - 1}"]
    return None


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: str = "2024", buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, preferring those like ``target``.

    Both inputs need ``text``, ``docs`` also an integer ``doc_id``; other columns are ignored. Words are runs
    of digits, lower-cased letters and non-ASCII characters. A null text has none, and weighs 0.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` (the weight plus noise that
    ``seed`` and the id fix) and ``rank``: 1 for the highest score drawn, null if not drawn. Equal scores are
    ranked by smaller id. Documents without an id share one noise and come last among equals; rows that share
    an id share its noise, and count one by one.
    """
    weights = weigh(docs, bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))
    scored = stored(weights.withColumn("score", F.col("weight") + noise), "scores")

    eligible = scored.where(F.col("n_features") >= least_words)
    count = eligible.count() * percent // 100
    key = F.struct("score", F.bitwise_not("doc_id").alias("id"), "n_features")
    last = kth_highest(eligible, key, count)
    unranked = F.lit(None).cast("long").alias("rank")
    if last is None:
        return scored.select("*", unranked)
    wins = (F.col("n_features") >= least_words) & (key >= last)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("n_features").desc()]
    ranked = running(in_ranges(scored.where(wins), [], order), [], order, rank=("sum", F.lit(1)))
    # Rows equal in every column can share the last place; only as many as were to be drawn are.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return ranked.select(*scored.columns, "rank").unionByName(scored.where(~wins).select("*", unranked))
