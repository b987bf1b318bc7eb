"""Token counts of a byte-level BPE tokenizer, merging only what is not one token as it stands.

Most pieces that the tokenizer's split pattern cuts from a text are vocabulary entries. Which
entries come out as a single token is proven once for the whole vocabulary. Those pieces are then
counted by a set lookup, and only the others go through the merges, each distinct one once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose classes no Unicode version disputes; words with others are left to the library.
SETTLED = regex.compile(r"[\t\n\r -~¡-ɏ]*")
# A blank between two such characters always begins a piece, so a text can be counted in parts cut there.
WORD_BEGINS = regex.compile(r"(?<=[!-~¡-ɏ])(?= [!-~¡-ɏ])")
REMEMBERED = 300_000
REMEMBERED_CHARS = 64


@lru_cache(maxsize=2)
def _loaded(definition: str) -> tuple[Tokenizer, regex.Pattern | None]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [regex.escape(t["content"]) for t in json.loads(definition)["added_tokens"]]
    return tokenizer, regex.compile("|".join(special)) if special else None


def whole_tokens(definition: str) -> frozenset[str]:
    """The strings of the vocabulary that are one piece of text and encode as one token."""
    tokenizer, _ = _loaded(definition)
    entries = [text for text in tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())]) if text]
    encoded = tokenizer.encode_batch(entries, add_special_tokens=False)
    return frozenset(text for text, e in zip(entries, encoded) if len(e.ids) == 1 and SPLIT.fullmatch(text) and SETTLED.fullmatch(text))


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's own library would."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.tokenizer, self.special = _loaded(definition)
        self.whole = whole
        self.merged: dict[str, int] = {}

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _rest(self, piece: str) -> int:
        found = self.merged.get(piece)
        if found is None:
            found = self._encoded(piece)
            if len(piece) <= REMEMBERED_CHARS:
                if len(self.merged) >= REMEMBERED:
                    self.merged.clear()
                self.merged[piece] = found
        return found

    def _settled(self, text: str) -> int:
        pieces = SPLIT.findall(text)
        rest = [piece for piece in pieces if piece not in self.whole]
        return len(pieces) - len(rest) + sum(map(self._rest, rest))

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1  # each special string between two parts is one token
        for part in parts:
            if SETTLED.fullmatch(part):
                total += self._settled(part)
            else:
                total += sum(self._settled(word) if SETTLED.fullmatch(word) else self._rest(word) for word in WORD_BEGINS.split(part))
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each whole ``text``.

    ``tokenizer_file`` is a byte-level BPE definition of the tokenizers library; counts equal that
    library's without begin, end or padding tokens. A special token's string inside a text is that
    token, as the library has it by default. A null text counts as empty. Repeated rows get equal
    counts. Input columns with the names of added ones are replaced.
    """
    docs = docs.drop("n_bytes", "n_tokens", "over_limit")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            found = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.record_batch([*batch.columns, pa.array(found, pa.int64())], names=[*batch.schema.names, "n_tokens"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    counted = docs.mapInArrow(count, f"{fields}, n_tokens long")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select(*docs.columns, n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
