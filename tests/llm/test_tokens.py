"""Packing and byte-level BPE against the public tokenizer libraries."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from botsieve.llm import byte_bpe, packing

from .rows import documents, texts


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_byte_bpe_equals_tiktoken_and_decodes(spark, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(file.read()))}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = texts() + [(30, "don't  stop\n\n  now 123 <|endoftext|>  x"), (31, "ab" * 3000), (32, " \n ")]
    found = byte_bpe.decode(byte_bpe.encode(documents(spark, rows), path), path).collect()
    got = sorted((np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["decoded"])) for r in found)
    assert got == sorted((library.encode_ordinary(t or ""), (t or "").encode()) for _, t in rows)
    together = byte_bpe.encode(documents(spark, rows), path, with_decoded=True).collect()
    assert sorted(map(tuple, together), key=repr) == sorted(((r["doc_id"], r["ids"], r["decoded"]) for r in found), key=repr)
    assert byte_bpe.encode(documents(spark, []), path).count() == 0


def test_words_with_equal_checksums_keep_their_own_ids(spark, tokenizers):
    # Made up for the test: the Thue-Morse word and its mirror have equal polynomial checksums modulo 2**64, whatever the base.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    rows = [(1, one), (2, one.translate(str.maketrans("ab", "ba")))]
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    read = byte_bpe.decode(byte_bpe.encode(documents(spark, rows).coalesce(1), path), path).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in read} == dict(rows)


@pytest.mark.parametrize("weights", [None, {"src0": 3.0, "src1": 1.0, "src2": 1.0}])
def test_packing_places_every_token_once_without_padding(spark, tokenizers, weights):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = [(i if i is not None else 99, t) for i, t in texts() if i != 14]
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    pieces = packing.pack(documents(spark, rows), path, weights=weights).collect()
    got = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(got.setdefault(p["doc_id"], [])) and p["doc_tokens"] == len(want[p["doc_id"]])
        got[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert got == want
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert all(n == packing.WINDOW or n & (n - 1) == 0 for n in filled.values())


def test_hundreds_of_weighted_sources_get_their_shares(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = spark.range(700).selectExpr("id as doc_id", "cast(id as string) as source", "repeat('a ', 200) as text")
    weights = {str(i): 50.0 if i == 650 else 1.0 for i in range(700)}
    first = [p for p in packing.pack(rows, path, weights=weights, window=4096).collect() if p["sequence_id"] == 0]
    assert sum(p["length"] for p in first) == 4096 and {p["doc_id"] for p in first} == set(range(700))
    heavy = sum(p["length"] for p in first if p["doc_id"] == 650)
    assert heavy >= 200  # all it has, 201 tokens, is less than its share


def test_packing_without_a_source_column(spark, tokenizers):
    rows = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, None)], "doc_id long, text string")
    assert sum(p["length"] for p in packing.pack(rows, os.path.join(tokenizers, "word_bpe_49k.json")).collect()) == 7


def test_packing_an_empty_table(spark, tokenizers):
    assert packing.pack(documents(spark, []), os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0


def test_mixture_keeps_its_shares_in_every_window():
    mixture = packing.Mixture({1: 40_000, 2: 40_000, 3: 40_000}, {1: 2.0, 2: 1.0, 3: 1.0}, window=100)
    shares = {}
    for queue in (1, 2, 3):
        for _, length, sequence, _ in mixture.pieces(queue, 0, 40_000):
            shares.setdefault(sequence, {}).setdefault(queue, 0)
            shares[sequence][queue] += length
    assert all(abs(shares[s][q] - n) <= 1 for s in range(790) for q, n in ((1, 50), (2, 25), (3, 25)))
    assert not re.search("nan", str(shares))
