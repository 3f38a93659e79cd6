"""Ids in pieces against the tokenizer's ids of whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from castlens.llm.byte_pair import VOCABULARY_FILE, PieceEncoder, document_token_digests, encode_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def odd_texts() -> list[str]:
    """Random texts of fragments that tokenizers split in special ways, many without any space."""
    rng = random.Random(3)
    parts = ["'s", "'ll", "'", "l", "!!", "  ", "\n", "\n\n ", "\t", "　", "\xa0", "\x85", "\x1f", "é", "漢字", "🙂", "👩‍👩‍👧", "the", "ing", "12", "3", "----", "<|endoftext|>", "<|endof", "text|>", "\x00", "ß", "Ö", "аб"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 300))) for _ in range(400)]
    dense = [p for p in parts if not p.isspace()]
    texts += ["".join(rng.choices(rng.sample(dense, rng.randint(1, 6)), k=rng.randint(50, 900))) for _ in range(600)]
    return texts + ["a" * 5000, "=" * 3001, "ab" * 2000, " " * 999 + "x", "漢" * 700, "🙂" * 500]


@pytest.mark.parametrize("leaf", [7, 128])
def test_pieces_give_the_ids_of_the_whole(path, leaf):
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = PieceEncoder(file.read(), leaf)
    for text in odd_texts():
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.encode([text])[0] == (len(ids), ",".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False)), text


def test_odd_rows(spark, path):
    rows = [(1, None, 5), (2, "", 5), (None, "a b", 5), (3, "a b", None), (3, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    out = sorted(map(tuple, encode_texts(docs, path).collect()), key=str)
    assert out == sorted([(1, 0, "", ""), (2, 0, "", ""), (None, 2, "64,275", "a b"), (3, 2, "64,275", "a b"), (3, 2, "64,275", "a b")], key=str)
    assert encode_texts(docs.limit(0), path).collect() == []


def test_stored_documents(spark, small_dir, path):
    whole = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in document_token_digests(spark, small_dir).collect():
        ids = whole.encode(texts[row.doc_id], add_special_tokens=False).ids
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), whole.decode(ids, skip_special_tokens=False))]
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), *sha)
