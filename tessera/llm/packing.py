"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import chunks, split_words

LENGTHS = (512, 1024, 2048, 4096)
GROUP_BYTES = 24 << 20
BETWEEN = "\n\n"


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: a fixed part, a part per word, and attention over all pairs."""
    return 256 + length + length**2 / 8192


def best_fit(sizes: np.ndarray, lengths: Sequence[int], cost: Callable[[int], float]) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and the length of each bin.

    Pieces go, largest first, into the open bin they leave the least room in. Where none has room, a
    bin opens with the length that costs least per word among those that hold the piece. At the end
    each bin shrinks to the shortest length that holds its contents.
    """
    lengths = sorted(lengths)
    opens = {}
    price = {length: cost(length) / length for length in lengths}
    for at, length in enumerate(lengths):
        for size in range(lengths[at - 1] + 1 if at else 0, length + 1):
            opens[size] = min(lengths[at:], key=lambda l: (price[l], l))
    bins, used, by_room, rooms = np.zeros(len(sizes), np.int64), [], [[] for _ in range(lengths[-1] + 1)], 0
    capacity: list[int] = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size  # bit r of ``rooms`` is set if a bin has room for exactly r words
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            found = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            found, room = len(used), opens[size]
            used.append(0)
            capacity.append(room)
        bins[i] = found
        used[found] += size
        if room > size:
            by_room[room - size].append(found)
            rooms |= 1 << (room - size)
    ends = np.asarray(lengths)
    return bins, ends[np.searchsorted(ends, np.asarray(used, np.int64))] if used else np.empty(0, np.int64)


def pack_documents(docs: DataFrame, lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Pack all texts into sequences of at most the permitted ``lengths``, counted in words.

    Takes ``doc_id`` and ``text``; returns one row per sequence: ``sequence_id``, ``length`` (permitted
    length it is padded to), ``n_words``, ``doc_ids`` and ``first_words`` (for each piece, its document
    and the index of its first word there) and ``text``, the pieces with a blank line between. A text
    longer than the longest length is cut there, as often as needed; pieces keep their own white
    space. Null texts and texts without words are in no sequence. Repeated rows are packed each for
    itself, and a null id stays null in ``doc_ids``. Other columns are ignored.

    Pieces are dealt at random to groups of about `GROUP_BYTES` of text, each packed by one task, so
    only the last bins of a group can stay poorly filled.
    """
    longest = max(lengths)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(total // GROUP_BYTES) + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = split_words(part.column("text"))
                place = np.arange(len(words.row)) - words.row_bounds()[words.row]
                first = np.flatnonzero(place % longest == 0)
                after = np.append(first[1:], len(words.row))
                raw, start, end = words.data.tobytes(), words.start[first].tolist(), words.end[after - 1].tolist()
                columns = [
                    part.column("doc_id").take(pa.array(words.row[first])), pa.array(place[first]), pa.array(after - first),
                    pa.array([raw[i:j].decode() for i, j in zip(start, end)], pa.string()),
                ]
                yield pa.record_batch(columns, names=["doc_id", "first_word", "n_words", "text"])

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("first_word", "ascending")])
        bins, capacity = best_fit(table.column("n_words").to_numpy(), lengths, cost)
        table = table.take(pa.array(np.argsort(bins, kind="stable")))
        edges = np.searchsorted(np.sort(bins), np.arange(len(capacity) + 1))
        texts, offsets = table.column("text").to_pylist(), pa.array(edges, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, table.column(c).combine_chunks()) for c in ("doc_id", "first_word")]
        return pa.table(
            {
                "sequence_id": (key[0].as_py() << 32) + np.arange(len(capacity)),
                "length": pa.array(capacity, pa.int32()),
                "n_words": pa.array(np.add.reduceat(table.column("n_words").to_numpy(), edges[:-1]), pa.int32()),
                "doc_ids": lists[0],
                "first_words": lists[1],
                "text": pa.array([BETWEEN.join(texts[i:j]) for i, j in zip(edges, edges[1:])], pa.string()),
            }
        )

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, first_word long, n_words long, text string")
    group = F.pmod(F.xxhash64("doc_id", "first_word", "text"), F.lit(groups))
    schema = "sequence_id long, length int, n_words int, doc_ids array<long>, first_words array<long>, text string"
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(pack, schema)
