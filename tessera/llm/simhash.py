"""SimHash near-duplicate detection with multi-index hashing.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints are cut into three
segments. Two fingerprints within the allowed distance must nearly agree in one of them, so each
is filed under every value in a small Hamming ball around its own segment, and only fingerprints
filed together are compared in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import local_components
from tessera.operators.components import connected_components
from tessera.session import ensure_checkpoint_dir

SEED = 42
SEGMENT_BITS = (23, 23, 18)
SMALL_GROUP = 48
ROWS_AT_ONCE = 1 << 20
BLOCK_ROWS = 1 << 15
MAX_BROADCAST_KEYS = 1 << 20  # 16 MB of keys and counts


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if more than half of the shingle hashes set it."""
    joined = b" ".join((text or "").encode().lower().split())  # bytes: only A-Z change, ASCII blanks split
    if not joined:
        return 0
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(joined)]
    digest, last = xxhash.xxh64_intdigest, min(shingle_words, len(starts)) - 1
    shingles = len(starts) - last
    hashes = np.fromiter((digest(joined[i:j], SEED) for i, j in zip(starts, ends[last:])), np.uint64, shingles)
    counts = np.zeros(64, np.int64)
    for i in range(0, shingles, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > shingles, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``docs`` with the ``fingerprint`` (as a signed 64-bit number) of each whole text in place of ``text``."""
    others = [c for c in docs.columns if c != "text"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.record_batch([*batch.select(others).columns, pa.array(found, pa.int64())], names=[*others, "fingerprint"])

    return docs.mapInArrow(of_batches, docs.drop("text").schema.add("fingerprint", "long"))


def _radii(max_distance: int) -> list[int]:
    """Ball sizes such that fingerprints apart by more in every segment exceed the distance."""
    count = len(SEGMENT_BITS)
    spare = max(0, max_distance + 1 - count)
    return [(spare + count - 1 - i) // count for i in range(count)]


def _flips(max_distance: int) -> list[list[int]]:
    """For each segment, the bit flips that lead from its value to every other in a small Hamming ball; no flip first."""
    return [
        [sum(1 << i for i in flips) for r in range(radius + 1) for flips in itertools.combinations(range(bits), r)]
        for bits, radius in zip(SEGMENT_BITS, _radii(max_distance))
    ]


def _own_keys() -> list[Column]:
    """The key of each segment's true value: the value and the segment's number."""
    starts = itertools.accumulate(SEGMENT_BITS, initial=0)
    values = [F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << bits) - 1) for at, bits in zip(starts, SEGMENT_BITS)]
    return [value * 4 + segment for segment, value in enumerate(values)]


def _filed(prints: DataFrame, max_distance: int) -> DataFrame:
    """Each fingerprint under every key of its segments' Hamming balls; ``own`` marks its true value."""
    keys = []
    for own, flips in zip(_own_keys(), _flips(max_distance)):
        ball = F.array(*[F.lit(flip * 4).cast("long") for flip in flips])
        keys.append(F.transform(ball, lambda flip: F.struct(own.bitwiseXOR(flip).alias("key"), (flip == 0).alias("own"))))
    return prints.select("fingerprint", F.explode(F.concat(*keys)).alias("k")).select("k.key", "k.own", "fingerprint")


def _crowded_keys(prints: DataFrame, max_distance: int, block_rows: int) -> DataFrame:
    """``key, blocks`` of the keys that a crowded segment value fills with more than ``block_rows`` fingerprints."""
    crowded = prints.select(F.explode(F.array(*_own_keys())).alias("own_key")).groupBy("own_key").count().where(F.col("count") > block_rows)
    balls = F.array(*[F.array(*[F.lit(flip * 4).cast("long") for flip in flips]) for flips in _flips(max_distance)])
    ball = F.element_at(balls, (F.col("own_key").bitwiseAND(3) + 1).cast("int"))
    reached = crowded.select(F.explode(F.transform(ball, lambda flip: F.col("own_key").bitwiseXOR(flip))).alias("key"), "count")
    return reached.groupBy("key").agg(F.ceil(F.sum("count") / block_rows).alias("blocks"))


def _split_crowded(filed: DataFrame, crowded: DataFrame) -> DataFrame:
    """Cut the groups of crowded keys into blocks, every two of which meet under a key of their own.

    However many fingerprints share a segment, a group then holds two blocks at most, and groups of one
    segment value are compared by many tasks.
    """
    crowded = crowded.checkpoint()
    few = crowded.count() <= MAX_BROADCAST_KEYS
    filed = filed.join(F.broadcast(crowded) if few else crowded, "key", "left")
    mine = F.pmod(F.xxhash64("fingerprint"), "blocks")
    meetings = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least(mine, other), F.greatest(mine, other)))
    keys = F.when(F.col("blocks").isNull(), F.array("key")).otherwise(meetings)
    return filed.select(F.explode(keys).alias("key"), "own", "fingerprint")


def _walk(prints: np.ndarray, own: np.ndarray, max_distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that span a large group: a fingerprint once reached is not compared as a target again."""
    left, right = [], []
    waiting = np.argsort(~own, kind="stable")
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            at = queue.pop()
            near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_distance
            if near.any():
                reached = waiting[near]
                left.append(np.full(len(reached), prints[at]))
                right.append(prints[reached])
                queue.extend(reached.tolist())
                waiting = waiting[~near]
        if not own[waiting].any():
            break
    return left, right


def _group_links(keys: np.ndarray, own: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys (rows sorted by key), enough to connect all that belong together."""
    edges = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    sizes = np.diff(edges)
    size = np.repeat(sizes, sizes)
    place = np.arange(len(keys)) - np.repeat(edges[:-1], sizes)
    left, right = [], []
    for step in range(1, SMALL_GROUP):
        first = np.flatnonzero((size <= SMALL_GROUP) & (place + step < size))
        if not len(first):
            break
        first = first[own[first] | own[first + step]]
        first = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= max_distance]
        left.append(prints[first])
        right.append(prints[first + step])
    for group in np.flatnonzero(sizes > SMALL_GROUP):
        i, j = edges[group], edges[group + 1]
        a, b = _walk(prints[i:j], own[i:j], max_distance)
        left += a
        right += b
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def fingerprint_links(prints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``node, other`` that connect all distinct fingerprints within ``max_distance`` bits."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"key": pa.array([], pa.int64()), "own": pa.array([], pa.bool_()), "fingerprint": pa.array([], pa.int64())})
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held = pa.concat_tables([held, pa.Table.from_batches([batch]).cast(held.schema)])
            if not len(held) or (batch is not None and len(held) < ROWS_AT_ONCE):
                continue
            keys, own, values = (held.column(i).to_numpy() for i in range(3))
            done = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))  # the last group may go on
            if done:
                a, b = _group_links(keys[:done], own[:done], values[:done].view(np.uint64), max_distance)
                if len(a):
                    nodes, lowest = local_components(a.view(np.int64), b.view(np.int64))
                    yield pa.record_batch([pa.array(nodes), pa.array(lowest)], names=["node", "other"])
                held = held.slice(done)

    filed = _split_crowded(_filed(prints, max_distance), _crowded_keys(prints, max_distance, block_rows))
    filed = filed.repartition("key").sortWithinPartitions("key")
    return filed.mapInArrow(of_partition, "node long, other long").where("node != other")


def _rooted(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Distinct fingerprints with the ``root`` that all of their group share."""
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return rooted.withColumn("root", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits, directly or through others.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``, ``fingerprint`` (16
    lowercase hex digits) and ``component_id``, the smallest doc_id of the group. Texts are
    lower-cased (A-Z only) and read whole. A text with fewer words than a shingle is one shingle; a
    null text or one without words has fingerprint zero and is linked like any other. Documents with
    a null id join groups but never name one. Repeated rows are kept, other columns ignored.

    Equal fingerprints collapse to one before any comparison, so exact copies cost nothing more,
    and a group of near copies yields links that connect it, not all its pairs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words).checkpoint()
    rooted = _rooted(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), max_distance)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(classes, "fingerprint").select("doc_id", digits, "component_id")


def keep_first_of_each_group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest doc_id stays, once.

    A null id comes after all others. Where ids are null or repeated, a hash of the text decides, so every
    group keeps one document. Groups are those of `near_duplicates`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Two hashes make 128 bits: different texts with one id or none never share a key.
    key = {"id__": F.col("doc_id").cast("long"), "hash__": F.xxhash64("text"), "check__": F.xxhash64(F.lit(1), "text")}
    keyed = docs.withColumns(key)
    prints = fingerprints(keyed.select(*key, "text"), shingle_words).checkpoint()
    first = F.min(F.struct(F.col("id__").isNull().alias("unnamed"), *key)).alias("first")
    rooted = _rooted(prints.groupBy("fingerprint").agg(first), max_distance)
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first")).select(*[F.col(f"first.{c}").alias(f"first_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in key]
    return keyed.join(firsts, same, "left_semi").dropDuplicates([*key]).select(docs.columns)
