"""Aligned tokens equal a plain comparison of byte ranges. All texts are made up."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clickcredit.llm import alignment, packing
from tests.llm.test_sequences import random_texts


def folder(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ranks():
    return packing.read_vocabulary(folder("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def model():
    with open(folder("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def spans(ids, tokens):
    ends = np.cumsum([len(tokens[i]) for i in ids]).tolist()
    return list(zip(ids, [0, *ends], ends))


def expected(texts, ranks, model):
    """Per text: numbers of tokens, groups and links, the groups as text, best links and the sum of counts."""
    first = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = {i: t for t, i in ranks.items()}
    pieces = {i: second.id_to_piece(i) for i in range(32_000)}
    pieces = {i: bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()}
    links, groups = [], []
    for text in texts:
        a = spans(first.encode(" " + text, add_special_tokens=False).ids, tokens) if text else []
        b = spans(second.encode(text), pieces) if text else []
        if b"".join(pieces[i] for i, *_ in b) != b" " + (text or "").encode():
            a = b = []
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        parts = [[",".join(str(i) for i, _, e in own if low < e <= high) for own in (a, b)] for low, high in zip([0, *cuts], cuts)]
        groups.append((len(a), len(b), len(cuts), ";".join(map("|".join, parts))))
    counts = Counter(link for own in links for link in own)
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (*sizes, len(own), sum(counts[link] == best[link[1]] for link in own), sum(counts[link] for link in own))
        for own, sizes in zip(links, groups)
    ]


TEXTS = [None, "", " ", "a▁b", "\x00\n", "<|endoftext|><s>", "same text", "same text", "word " * 700, "xyzzy" * 900, "漢字" * 400]


@pytest.mark.parametrize("hot_pairs", [0, 60, 1 << 20])
def test_equals_overlapping_ranges(spark, ranks, model, hot_pairs, scratch_dir):
    texts = [*TEXTS, *random_texts(80)]
    rows = [(i % 90 or None, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    alignment.align(docs, ranks, model).write.parquet(f"{scratch_dir}/aligned")
    aligned = spark.read.parquet(f"{scratch_dir}/aligned")
    found = alignment.with_link_counts(aligned, hot_pairs).collect()
    columns = ["n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert Counter((r.doc_id, *(r[c] for c in columns)) for r in found) == Counter(
        (row[0], *values) for row, values in zip(rows, expected(texts, ranks, model))
    )


def test_no_rows(spark, ranks, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.align(docs, ranks, model)).collect() == []
