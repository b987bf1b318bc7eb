"""Removal of passages that repeat an earlier document, word for word.

A count-min sketch of all word windows comes first: each task sketches its part of the corpus,
the parts are merged, and the merged sketch never underestimates how often a window occurs. Only
windows that it estimates as repeated are then grouped exactly, so none is lost and most of the
corpus is never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import chunks, cut_text, mix, split_words, window_hashes

SKETCH_ROWS = 2
SEGMENT_BYTES = 1 << 20
MAX_SKETCH_BITS = 29  # 64 MB, the most that is broadcast
BYTES_PER_SKETCH = 2 << 30  # text that one task sketches at most
PIECE_BYTES = 1 << 18  # text whose windows are hashed at once
BATCH_BYTES = 4 << 20  # text sent to a Python worker at once while sketching


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send texts to Python in batches of about ``BATCH_BYTES``. Spark counts rows only by default,
    and both the executor and the worker hold a batch whole, beside the worker's sketch."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def _overlapping(text: pa.Scalar, window: int) -> Iterator[list[bytes]]:
    """The words of a long text in pieces. Each begins with the last ``window - 1`` words of the one before,
    so every window lies whole in exactly one piece."""
    words: list[bytes] = []
    for piece in cut_text(text, size=PIECE_BYTES):
        words = words[max(0, len(words) - window + 1) :] + piece.encode().split()
        yield words


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all windows of a batch, and the row each one lies in."""
    start = 0
    for part in chunks(batch.select(["text"]), size=PIECE_BYTES):
        texts, first_row = part.column("text"), start
        start += part.num_rows
        if _is_long(texts[0]):  # chunks begin with their only long text
            for words in _overlapping(texts[0], window):
                hashes, _ = window_hashes(split_words(pa.array([b" ".join(words)]).cast(pa.string())), window)
                yield hashes, np.full(len(hashes), first_row)
            texts, first_row = texts[1:], first_row + 1
        if len(texts):
            words = split_words(texts)
            hashes, first = window_hashes(words, window)
            yield hashes, words.row[first] + first_row


def _is_long(text: pa.Scalar) -> bool:
    return text.is_valid and text.as_buffer().size > PIECE_BYTES


def _cells(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each hash in one row of the sketch."""
    own = hashes if not row else mix(hashes + np.uint64(row))
    return (own >> np.uint64(64 - bits)) + np.uint64(row << bits)


def _add(once: np.ndarray, twice: np.ndarray, cells: np.ndarray) -> None:
    """Count cells in two bitmaps: seen at all, and seen more than once."""
    cells = np.sort(cells)
    repeated = cells[1:][cells[1:] == cells[:-1]]
    for found, is_repeat in ((cells, False), (repeated, True)):
        if not len(found):
            continue
        place = (found >> np.uint64(3)).astype(np.int64)
        bit = np.left_shift(np.uint8(1), (found & np.uint64(7)).astype(np.uint8))
        edges = np.flatnonzero(np.diff(place, prepend=-1))
        place, bit = place[edges], np.bitwise_or.reduceat(bit, edges)
        if is_repeat:
            twice[place] |= bit
        else:
            twice[place] |= once[place] & bit
            once[place] |= bit


def repeated_window_sketch(docs: DataFrame, window: int, bits: int, text_bytes: int) -> np.ndarray:
    """A bitmap of sketch cells that windows of the corpus hit more than once; 2**bits cells in all."""
    size, row_bits = (1 << bits) // 8, bits - SKETCH_ROWS.bit_length() + 1
    step = min(SEGMENT_BYTES, size)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for batch in batches:
            for hashes, _ in _windows(batch, window):
                for row in range(SKETCH_ROWS):
                    _add(once, twice, _cells(hashes, row, row_bits))
        for i in range(0, size, step):
            if once[i : i + step].any():
                maps = [pa.array([zlib.compress(m[i : i + step].tobytes(), 1)]) for m in (once, twice)]
                yield pa.record_batch([pa.array([i // step], pa.int32()), *maps], names=["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(zlib.decompress(row[m]), np.uint8) for m in ("once", "twice"))
                seen, again = merged.get(row["segment"], (np.zeros_like(once), np.zeros_like(once)))
                merged[row["segment"]] = (seen | once, again | twice | (seen & once))
        for segment, (_, again) in merged.items():
            cells = pa.array([zlib.compress(again.tobytes(), 1)])
            yield pa.record_batch([pa.array([segment], pa.int32()), cells], names=["segment", "cells"])

    # Every sketch is shuffled, so a task makes one of many input splits; more tasks than cores only for their length.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, text_bytes // BYTES_PER_SKETCH)
    parts = docs.select("text").coalesce(tasks)
    parts = parts.mapInArrow(sketch, "segment int, once binary, twice binary")
    bitmap = np.zeros(size, np.uint8)
    with _small_batches(docs.sparkSession):
        for row in parts.repartition("segment").mapInArrow(merge, "segment int, cells binary").toLocalIterator():
            bitmap[row.segment * step : (row.segment + 1) * step] = np.frombuffer(zlib.decompress(row.cells), np.uint8)
    return bitmap


def _estimated_repeated(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which windows occur more than once by every row of the sketch."""
    row_bits = (len(bitmap) * 8).bit_length() - SKETCH_ROWS.bit_length()
    found = np.ones(len(hashes), bool)
    for row in range(SKETCH_ROWS):
        cells = _cells(hashes, row, row_bits)
        found &= (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return found


def sketch_bits(text_bytes: int, most: int = MAX_SKETCH_BITS) -> int:
    """Sketch size for a corpus: at least one cell for every two bytes of text, up to ``most`` bits."""
    return max(16, min(most, (text_bytes // 2).bit_length()))


def remove_repeated_passages(docs: DataFrame, window: int = 13, bits: int | None = None) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that also starts in an earlier document.

    Earlier means a smaller ``doc_id``. Windows are judged on the input, not on what is left of it.
    Returns the columns of ``docs`` plus ``kept_text`` (the words left, joined by one space),
    ``n_words`` and ``n_removed``; columns of these names in the input are replaced. A null text has
    no words and gives an empty ``kept_text``. Rows with a null id keep all their words and are
    nobody's earlier document. Rows that share an id count as one document.

    ``bits`` sets the sketch size, by default from the corpus (`sketch_bits`). A smaller sketch
    sends more windows to the exact grouping and changes no result. Windows are told apart by
    64-bit hashes. Long texts are read in pieces, so memory does not grow with their windows.
    """
    spark = docs.sparkSession
    docs = docs.drop("kept_text", "n_words", "n_removed")
    owned_column = "owned"
    while owned_column in docs.columns:
        owned_column += "_"
    text_bytes = int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    bitmap = spark.sparkContext.broadcast(repeated_window_sketch(docs, window, bits or sketch_bits(text_bytes), text_bytes))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, row in _windows(batch, window):
                found = _estimated_repeated(hashes, bitmap.value)
                ids = batch.column("doc_id").take(pa.array(row[found]))
                yield pa.record_batch([pa.array(hashes[found].view(np.int64)), ids], names=["hash", "doc_id"])

    def covered(words: list[bytes], own: np.ndarray) -> np.ndarray:
        """Which words lie in a window that an earlier document owns."""
        hashes, first = window_hashes(split_words(pa.array([b" ".join(words)]).cast(pa.string())), window)
        late = first[_estimated_repeated(hashes, bitmap.value) & ~np.isin(hashes.view(np.int64), own)]
        depth = np.zeros(len(words) + 1, np.int32)
        np.add.at(depth, late, 1)
        np.add.at(depth, late + window, -1)
        return np.cumsum(depth[:-1]) > 0

    def strip_long(text: pa.Scalar, own: np.ndarray) -> tuple[str, int, int]:
        kept, n_words, n_removed, open_cover = [], 0, 0, np.zeros(0, bool)
        words: list[bytes] = []
        for words in _overlapping(text, window):
            cover = covered(words, own)
            cover[: len(open_cover)] |= open_cover
            settled = max(0, len(words) - window + 1)  # the next piece can still cover the rest
            kept += [word for word, gone in zip(words[:settled], cover.tolist()) if not gone]
            n_words, n_removed, open_cover = n_words + settled, n_removed + int(cover[:settled].sum()), cover[settled:]
        kept += [word for word, gone in zip(words[len(words) - len(open_cover) :], open_cover.tolist()) if not gone]
        return b" ".join(kept).decode(), n_words + len(open_cover), n_removed + int(open_cover.sum())

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=PIECE_BYTES):
                texts, ids, owned = part.column("text"), part.column("doc_id"), part.column(owned_column)
                is_long = _is_long(texts[0])
                words = split_words(pa.concat_arrays([pa.nulls(1, texts.type), texts[1:]]) if is_long else texts)
                hashes, first = window_hashes(words, window)
                found = _estimated_repeated(hashes, bitmap.value)
                hashes, first = hashes[found].view(np.int64), first[found]
                bounds, hits = words.row_bounds(), np.searchsorted(first, words.row_bounds())
                n_words, n_removed, kept = np.diff(bounds), [], []
                for i in range(part.num_rows):
                    own = owned[i].values.to_numpy() if owned[i].is_valid else np.empty(0, np.int64)
                    if is_long and not i and ids[i].is_valid:
                        text, n_words[i], removed = strip_long(texts[i], own)
                        kept.append(text)
                        n_removed.append(removed)
                        continue
                    mine = (texts[i].as_py() or "").encode().split()
                    n_words[i] = len(mine)
                    a, b = hits[i], hits[i + 1]
                    if a < b and ids[i].is_valid:
                        late = first[a:b][~np.isin(hashes[a:b], own)] - bounds[i]
                        depth = np.zeros(len(mine) + 1, np.int32)
                        np.add.at(depth, late, 1)
                        np.add.at(depth, late + window, -1)
                        keep = np.cumsum(depth[:-1]) == 0
                        n_removed.append(len(mine) - int(keep.sum()))
                        mine = [word for word, stays in zip(mine, keep.tolist()) if stays] if n_removed[-1] else mine
                    else:
                        n_removed.append(0)
                    kept.append(b" ".join(mine).decode())
                made = [pa.array(kept, pa.string()), pa.array(n_words), pa.array(n_removed, pa.int64())]
                rest = part.select([n for n in part.schema.names if n != owned_column])
                yield pa.record_batch([*rest.columns, *made], names=[*rest.schema.names, "kept_text", "n_words", "n_removed"])

    # The first document of a sequence owns it; every other document holding it loses it.
    owners = (
        docs.where("doc_id is not null").select("doc_id", "text")
        .mapInArrow(candidates, "hash long, doc_id long")
        .groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id").agg(F.collect_list("hash").alias(owned_column))
    )
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.join(owners, "doc_id", "left").select(*docs.columns, owned_column).mapInArrow(
        strip, f"{fields}, kept_text string, n_words long, n_removed long"
    )
