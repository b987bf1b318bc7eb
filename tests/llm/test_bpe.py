"""Encoding against the tiktoken library, and exact round trips. The texts are made up for the test."""

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from tessera.llm import bpe

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["  ", "\n", "\t", " ", " ", "a", "'s", "'S", "é", "漢字", "1", "٣", "!", "\x1c", "\x85", "👍🏽", "<|endoftext|>", "Wörter", "the", "\x00"]


@pytest.fixture(scope="module")
def library():
    with open(RANK_FILE, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(8)
    texts = [None, "", " ", "the same", "the same", "word " * 300_000, "x" * 5000]
    texts += ["".join(rng.choices(ODD, k=rng.randint(1, 25))) for _ in range(2000)]
    rows = [(i, text, b"mine", "mine") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary, decoded string").repartition(3)
    found = bpe.decode_tokens(bpe.encode_texts(docs, RANK_FILE), RANK_FILE)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    for row in found.collect():
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id] or "")


def test_every_token_encodes_as_itself(library):
    codec = bpe.Codec(bpe.rank_file_model(RANK_FILE))
    spelled = [codec.model.id_to_piece(i) for i in range(len(codec.tokens))]
    assert codec.model.encode(spelled) == [[i] for i in range(len(spelled))]


def test_ranks_with_gaps_are_refused(tmp_path):
    file = tmp_path / "ranks"
    file.write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        bpe.rank_file_model(str(file))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_tokens(bpe.encode_texts(none, RANK_FILE), RANK_FILE).count() == 0
