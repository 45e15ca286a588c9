"""Byte-pair encoding: the ids of the published library, and exact round trips. Texts are made up."""

import os
import random

import numpy as np
import pytest
import tiktoken

from clickcredit.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def published(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_text(rng):
    chars = rng.choice(["ab \n", "the isation", "'s 'll12", "äß漢字한글ไทย ", "", "\x1c\x85  x", "٣²½x", "\U0001f44d‍☃"])
    chars = chars or [chr(rng.choice([rng.randrange(1, 0xD800), rng.randrange(0xE000, 0x110000)])) for _ in range(9)]
    return "".join(rng.choice(chars) for _ in range(rng.randrange(80)))


def test_ids_equal_the_published_ones(ranks, published):
    encoder, rng = byte_pairs.Encoder(ranks), random.Random(3)
    for text in ["", "<|endoftext|>", "a" * 20_000, "ab" * 9000 + "c", " " * 5000 + "x", *(random_text(rng) for _ in range(4000))]:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == published.encode_ordinary(text), text[:80]


def test_any_vocabulary_gives_what_merging_by_rank_gives():
    rng = random.Random(8)
    for _ in range(60):
        tokens = [bytes([b]) for b in range(256)]
        for _ in range(40):  # as training does: each new token joins two known ones
            joined = rng.choice(tokens[97:100] + tokens[256:]) + rng.choice(tokens[97:100] + tokens[256:])
            if joined not in tokens:
                tokens.append(joined)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        encoder = byte_pairs.Encoder(ranks)
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 30)))
            parts = [bytes([b]) for b in word.encode()]
            while len(parts) > 1:
                rank, k = min((ranks.get(a + b, 999), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == 999:
                    break
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            if word.encode() in ranks:
                parts = [word.encode()]
            assert encoder._tokens(word) == [part.decode("latin-1") for part in parts]


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError, match="lacks the bytes"):
        byte_pairs.Encoder({b"a": 0})


def test_rows_decode_to_their_texts(spark, ranks, published):
    texts = [None, "", "x", "x", "\n" * 1_500_000, "wörd " * 30_000, "<|endoftext|>"]
    docs = spark.createDataFrame([(i if i != 2 else None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for t in texts)
    held = {r.doc_id: r.ids for r in rows}
    assert held[0] == held[1] == [] and held[None] == held[3] == published.encode_ordinary("x")
    both = byte_pairs.encode_texts(docs, ranks, decode=True).collect()
    assert sorted((bytes(r.decoded), r.ids) for r in both) == sorted((bytes(r.decoded), r.ids) for r in rows)
    empty = byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), ranks), ranks)
    assert empty.collect() == []
