"""Encoding and packing: exact round trips, plain searches and the published tokenizer. Texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickcredit.llm import packing, pieces


def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(folder(), "piece_bpe_32k.model"))


def random_texts(n, seed=5):
    rng = random.Random(seed)
    parts = ["the an ", "  \n\tä漢𝄞☃", "tion wh ing ", "....", "  ", "'s 12"]
    return ["".join(rng.choice(rng.choice(parts)) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_segmentation_is_the_best_one(model):
    special = set(model.byte_ids.tolist())
    scores = {t.decode(): model.scores[i] for i, t in enumerate(model.texts) if t and i not in special}
    lowest = model.scores.min() - 10
    encoder = pieces.Encoder(model)
    texts = random_texts(400)
    for text, ids in zip(texts, encoder.encode(texts)):
        marked = " " + text if text else ""
        best = [0.0] + [-np.inf] * len(marked)
        for i in range(len(marked)):
            if marked[i] not in scores:
                best[i + 1] = max(best[i + 1], best[i] + lowest)
            for j in range(i + 1, min(len(marked), i + 48) + 1):
                if marked[i:j] in scores:
                    best[j] = max(best[j], best[i] + scores[marked[i:j]])
        unknown = sum(c not in scores for c in marked)
        found = sum(model.scores[i] for i in ids if i not in special) + unknown * lowest
        assert found == pytest.approx(best[-1]), text
        assert pieces.decode(ids, model) == text


def test_encoded_rows_restore_their_texts(spark, model):
    texts = [None, "", " ", "a" * 50000, *random_texts(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pieces.encode_texts(docs, model).collect()}
    assert len(rows) == len(texts) and all(r.restored and r.n_ids == len(r.ids) for r in rows.values())
    assert rows[0].ids == rows[1].ids == []


def test_words_are_remembered_within_a_bound(model, monkeypatch):
    """Texts without spaces are one word each; they are encoded, but not kept."""
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 20_000)
    rng, encoder = random.Random(8), pieces.Encoder(model)
    for _ in range(20):
        texts = ["".join(rng.choice("漢字仮名交文") for _ in range(3000)), " ".join(str(rng.random())[2:8] for _ in range(60))]
        assert [pieces.decode(ids, model) for ids in encoder.encode(texts)] == texts
        assert max(map(len, encoder.known)) <= pieces.REMEMBERED_LENGTH and encoder.bytes < 40_000


def test_a_marker_in_the_text_reads_back_as_a_space(model):
    assert pieces.decode(pieces.Encoder(model).encode(["a▁b"])[0], model) == "a b"


def test_pieces_are_those_of_the_tokenizer_and_fill_sequences(spark):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [None, "", "<|endoftext|>", "word " * 900, *random_texts(150), "x y " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = packing.pack(docs, packing.read_vocabulary(path), 64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert own[-1].start + own[-1].length == len(ids) and all(r.length == 64 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for held in by_sequence.values():
        end = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def fewest_bins(sizes, capacity):
    """Exact answer by trying every assignment of a few pieces."""
    best = len(sizes)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(sizes):
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= sizes[k] and room not in rooms[:i]:
                place(k + 1, [*rooms[:i], room - sizes[k], *rooms[i + 1 :]])
        place(k + 1, [*rooms, capacity - sizes[k]])

    place(0, [])
    return best


def test_bin_completion_finds_the_fewest_sequences():
    rng = random.Random(6)
    more = 0
    for _ in range(150):
        sizes = sorted((rng.randint(5, 45) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = np.bincount(sizes, minlength=65)
        fillings = packing.complete_bins(counts, 64)
        used = [size for lengths, times in fillings for size in lengths * times]
        assert sorted(used) == sorted(sizes) and all(sum(lengths) <= 64 for lengths, _ in fillings)
        more += sum(times for _, times in fillings) - fewest_bins(sizes, 64)
    assert more == 0


def test_packing_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, packing.read_vocabulary(os.path.join(folder(), "byte_bpe_50k.json"))).count() == 0


@pytest.mark.parametrize("low, high", [(150, 350), (200, 500), (260, 520)])
def test_never_more_sequences_than_best_fit_decreasing(low, high):
    rng = random.Random(low)
    sizes = sorted((rng.randint(low, high) for _ in range(2000)), reverse=True)
    rooms = []
    for size in sizes:
        best = min((r for r in rooms if r >= size), default=None)
        if best is not None:
            rooms.remove(best)
        rooms.append((1024 if best is None else best) - size)
    fillings = packing.complete_bins(np.bincount(sizes, minlength=1025), 1024, steps=500)
    used = [size for lengths, times in fillings for size in lengths * times]
    assert sorted(used, reverse=True) == sizes and all(sum(lengths) <= 1024 for lengths, _ in fillings)
    assert sum(times for _, times in fillings) <= len(rooms)


def test_very_long_white_space(spark):
    path = os.path.join(folder(), "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["a" + " " * 3_000_000 + "b", "\n" * 3_000_000]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (None, texts[1])], "doc_id long, text string")
    rows = packing.pack(docs, packing.read_vocabulary(path)).collect()
    for doc, text, copies in ((1, texts[0], 2), (None, texts[1], 1)):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        own = [r for r in rows if r.doc_id == doc]
        assert sum(r.length for r in own) == copies * len(ids)
        assert {r.ids_crc32 for r in own} == {zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own}
