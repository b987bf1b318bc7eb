"""Byte-level BPE encoding and decoding from a file of token ranks.

The vocabulary is written as a sentencepiece BPE model: every byte becomes one printable character,
every token a piece scored by its negative rank, so that the model merges the pairs that the ranks
would merge. Text is cut by the split pattern first and each cut is encoded by itself. Decoding looks
up the bytes of each token.
"""

from __future__ import annotations

import base64
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tessera.llm.words import chunks

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No cut reaches from other characters into white space, so a text can be encoded word by word.
WORDS = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
WORD_BEGINS = regex.compile(r"\S (?=\S)")
REMEMBERED_CHARS = 8_000_000
PIECE_CHARS = 1 << 20

# One printable character for each byte: itself where it is printable, else one past Latin-1.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_CHARS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}
BYTE_CHARS = "".join(_CHARS[b] for b in range(256))
CHAR_BYTES = {char: b for b, char in enumerate(BYTE_CHARS)}


def _spelled(data: bytes) -> str:
    return charmap_decode(data, "strict", BYTE_CHARS)[0]


def rank_file_model(rank_file: str) -> bytes:
    """A serialised sentencepiece model of a rank file: lines of a base64 token, a blank and its rank.

    Ranks have to run from 0 without gaps; they are the ids.
    """
    with open(rank_file, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError(f"{rank_file}: ranks do not run from 0 without gaps")
    model = ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_spelled(token), score=-rank)
    # The library asks for an unknown piece; no byte is spelled with a blank, so it never matches.
    model.pieces.add(piece=" ", score=0, type=ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id, model.trainer_spec.bos_id, model.trainer_spec.eos_id, model.trainer_spec.pad_id = len(tokens), -1, -1, -1
    spec = model.normalizer_spec
    spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


class Codec:
    """Encodes text to packed ids (little-endian unsigned 32-bit integers) and decodes them."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        spelled = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size() - 1))
        self.tokens = [bytes(map(CHAR_BYTES.__getitem__, piece)) for piece in spelled]
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _learn(self, words: list[str]) -> None:
        """Encode words not met yet, the cuts of all of them in one call."""
        cuts = [SPLIT.findall(word) for word in words]
        found = iter(self.model.encode([_spelled(cut.encode()) for own in cuts for cut in own], num_threads=1))
        for word, own in zip(words, cuts):
            self.known[word] = array("I", chain.from_iterable(islice(found, len(own)))).tobytes()
            self.known_chars += len(word)

    def encode(self, text: str) -> bytes:
        done, start = [], 0
        while start < len(text):  # a long text is encoded in pieces that end before a word
            ahead = WORD_BEGINS.search(text, start + PIECE_CHARS)
            end = ahead.start() + 1 if ahead else len(text)
            words = WORDS.findall(text, start, end)
            if self.known_chars > REMEMBERED_CHARS:
                self.known, self.known_chars = {}, 0
            new = set(words).difference(self.known)
            if new:
                self._learn(list(new))
            done.append(b"".join(map(self.known.__getitem__, words)))
            start = end
        return b"".join(done)

    def decode(self, ids: bytes) -> bytes:
        step = 4 * PIECE_CHARS
        pieces = (np.frombuffer(ids[i : i + step], "<u4").tolist() for i in range(0, len(ids), step))
        return b"".join([b"".join([self.tokens[i] for i in piece]) for piece in pieces])


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``token_ids`` to ``docs``: the ids of each whole ``text``, packed as little-endian unsigned 32-bit integers.

    Ids are those that the ranks of ``rank_file`` give, without special tokens. A null text counts as
    empty and has no ids. Repeated rows get equal ids. An input column ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")
    model = docs.sparkSession.sparkContext.broadcast(rank_file_model(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for part in chunks(batch):
                ids = pa.array([codec.encode(text.as_py() or "") for text in part["text"]], pa.binary())
                yield pa.record_batch([*part.columns, ids], names=[*part.schema.names, "token_ids"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(encode, f"{fields}, token_ids binary")


def decode_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded`` to ``docs``: the bytes that each row's ``token_ids`` stand for; none for null.

    Ids of a whole text give its UTF-8 bytes. An id outside the vocabulary is an error. An input column
    ``decoded`` is replaced.
    """
    docs = docs.drop("decoded")
    model = docs.sparkSession.sparkContext.broadcast(rank_file_model(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for part in chunks(batch, "token_ids"):
                found = pa.array([codec.decode(ids.as_py() or b"") for ids in part["token_ids"]], pa.binary())
                yield pa.record_batch([*part.columns, found], names=[*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(decode, f"{fields}, decoded binary")
