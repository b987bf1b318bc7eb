"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of the embeddings of its subwords, byte sequences that do not reach over a
blank, each hashed to a row of one table. The table and the softmax are fitted by stochastic
gradient descent on a bounded sample of labelled texts. Because the model is linear in the average,
scoring folds both into one weight per subword and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import BLANKS, chunks, mix, text_pieces

BUCKET_BITS = 16
SUBWORD_BYTES = (2, 3, 4)
DIMENSIONS = 16
ROUNDS = 6
ROWS_PER_LANGUAGE = 1_000
LONGEST_SAMPLE = 100_000  # characters; longer texts teach the model nothing, so that the sample stays small
PIECE_BYTES = 1 << 17
UNKNOWN = "und"
_BYTES = np.arange(256, dtype=np.uint64)
_BYTES[65:91] += 32  # A-Z as a-z
_BYTES[9:14] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Weights of every subword for each language, and the sharpness that calibrates probabilities."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all subwords of some texts, in order, and where those of each text begin (one more entry at the end)."""
    # Each text stands between blanks, so subwords know where words begin and end.
    raw = np.frombuffer(b"".join(b" %b " % (t or "").encode() for t in texts.to_pylist()), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len((t or "").encode()) + 2 for t in texts.to_pylist()])]).astype(np.int64)
    values = _BYTES[raw]
    blanks = np.concatenate([[0], np.cumsum(values == 32)])
    rows, places = [], []
    for size in SUBWORD_BYTES:
        count = max(0, len(values) - size + 1)
        code = np.zeros(count, np.uint64)
        for i in range(size):
            code = (code << np.uint64(8)) | values[i : i + count]
        at = np.flatnonzero((blanks[size - 1 : size - 1 + count] == blanks[1 : 1 + count]) & (code != 0x2020))
        rows.append((mix(code[at] + np.uint64(size << 40)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        places.append(at)
    place = np.concatenate(places)
    order = np.argsort(place, kind="stable")
    return np.concatenate(rows)[order], np.searchsorted(place[order], bounds)


def _subwords_of_each(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """Table rows of the subwords of each text.

    All lie in one array of the narrowest type, which the system takes back whole once training ends;
    the memory of many arrays of their own would stay with the process.
    """
    room = sum(len(SUBWORD_BYTES) * (text.as_buffer().size + 2) for text in texts)
    held, parts, end = np.empty(room, np.min_scalar_type((1 << BUCKET_BITS) - 1)), [], 0
    for i in range(len(texts)):
        rows, _ = subwords(texts.slice(i, 1).combine_chunks())
        start, end = end, end + len(rows)
        held[start:end] = rows
        parts.append(held[start:end])
    return parts


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def sample_labelled(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> pa.Table:
    """About ``rows_per_language`` different whole texts of each language, chosen by a hash of the text.

    A text counts once however often it is repeated, so copies neither swell the sample nor crowd out others.
    """
    labelled = labelled.where(f"lang is not null and char_length(text) <= {LONGEST_SAMPLE}").select("text", "lang")
    texts = F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts")
    counts = {r.lang: r.texts for r in labelled.groupBy("lang").agg(texts).collect()}
    if not counts:
        return pa.table({"text": pa.array([], pa.string()), "lang": pa.array([], pa.string())})
    shares = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, int((1 << 20) * min(1.0, rows_per_language / n)))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < shares[F.col("lang")]
    table = labelled.where(chosen).distinct().toArrow()
    return table.sort_by([("lang", "ascending"), ("text", "ascending")])


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, seed: int = 3) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``; rows without either are left out. Equal input gives an equal model.

    Every step sees a whole text or a random stretch of one, so that short texts are known too. A
    tenth of the sample is kept back to calibrate the probabilities.
    """
    table = sample_labelled(labelled, rows_per_language)
    languages = sorted(set(table.column("lang").to_pylist()))
    target = np.searchsorted(languages, table.column("lang").to_pylist()) if languages else np.empty(0, np.int64)
    texts = _subwords_of_each(table.column("text"))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = rng.permutation(len(texts))
    held, used = order[: len(order) // 10], order[len(order) // 10 :]

    def stretch(rows: np.ndarray) -> np.ndarray:
        size = min(len(rows), int(rng.integers(8, 400)))
        start = int(rng.integers(0, len(rows) - size + 1))
        return rows[start : start + size]

    for step in range(ROUNDS):
        rate = 0.5 * (1 - step / ROUNDS)
        for i in rng.permutation(used):
            rows = texts[i] if rng.random() < 0.5 or not len(texts[i]) else stretch(texts[i])
            if not len(rows):
                continue
            rows, times = np.unique(rows.astype(np.int32), return_counts=True)  # sorts faster than 16 bits
            share = (times / times.sum()).astype(np.float32)
            middle = share @ vectors[rows]
            error = _softmax(middle @ softmax + bias)
            error[target[i]] -= 1
            slope = softmax @ error
            softmax -= rate * np.outer(middle, error)
            bias -= 0.1 * rate * error
            # The average dilutes each subword's share of the step; the factor makes up for it.
            vectors[rows] -= rate * np.sqrt(len(rows)) * share[:, None] * slope

    weights = vectors @ softmax
    tries = [(weights[part].mean(axis=0) + bias, target[i]) for i in held if len(texts[i]) for part in (texts[i], stretch(texts[i]))]
    sharpness = 1.0
    if tries:
        scores, right = np.array([s for s, _ in tries]), np.array([t for _, t in tries])
        loss = lambda by: -np.log(_softmax(scores * by)[np.arange(len(right)), right] + 1e-12).mean()
        sharpness = float(min(np.geomspace(0.25, 16, 25), key=loss))
    return LanguageModel(languages, weights.astype(np.float32), bias, sharpness)


def identify(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``docs``, from each whole ``text`` alone.

    ``score`` is the calibrated probability of the predicted language. A prediction is rejected
    (``accepted`` false) when its score is below ``least_score``, by default when it is likelier wrong
    than right. Null texts and texts without a letter are ``und`` with score 0 and rejected. So is
    every text if the model has no language. Repeated rows get equal answers. Input columns with
    the names of added ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted", "has_letter__")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in chunks(batch, size=1 << 19):
                letters = part.column("has_letter__").to_numpy(zero_copy_only=False)
                rest = part.select([n for n in part.schema.names if n != "has_letter__"])
                best, score = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows)
                known = np.flatnonzero(letters) if model.languages else np.empty(0, np.int64)
                if len(known):
                    sums, counts = np.zeros((len(known), len(model.languages))), np.zeros(len(known))
                    # A long text comes in several pieces, whose subwords add up.
                    for piece, first in text_pieces(part.column("text").take(pa.array(known)), BLANKS, PIECE_BYTES):
                        rows, bounds = subwords(piece)
                        mine, met = slice(first, first + len(piece)), np.diff(bounds)
                        added = np.stack([np.add.reduceat(np.append(w[rows], 0), bounds[:-1], dtype=np.float64) for w in model.weights.T], axis=1)
                        sums[mine] += np.where(met[:, None] > 0, added, 0)
                        counts[mine] += met
                    chance = _softmax((sums / counts[:, None] + model.bias) * model.sharpness)
                    best[known], score[known] = chance.argmax(axis=1), chance.max(axis=1)
                names = pa.array([model.languages[b] if s else UNKNOWN for b, s in zip(best, score)], pa.string())
                made = [names, pa.array(score), pa.array((score >= least_score) & (score > 0))]
                yield pa.record_batch([*rest.columns, *made], names=[*rest.schema.names, "lang_pred", "score", "accepted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("has_letter__", has_letter).mapInArrow(predict, f"{fields}, lang_pred string, score double, accepted boolean")
