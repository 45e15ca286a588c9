"""Encode text into SentencePiece pieces and back, by a unigram model.

The most likely segmentation maximises the sum of the pieces' log scores. A double-array trie
over the pieces' UTF-8 bytes yields every piece at every position, and a Viterbi pass picks
the best path. Both run over many words at once as array operations. Since no piece reaches
across the start of a word, words are segmented once per task and then looked up.

A space becomes the marker U+2581, and one is put before the text. Characters in no piece are
written as byte pieces. Decoding reverses all of this; only a marker that was in the text
itself comes back as a space.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from sys import getsizeof

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickcredit.llm.texts import bounded, strings

MARKER = "▁"
#: A task forgets the words it has segmented when they take more bytes than this.
REMEMBERED_BYTES = 150_000_000
#: Longer words, such as whole paragraphs of a script without spaces, hardly come twice.
REMEMBERED_LENGTH = 50
#: How much less likely than the rarest piece a character without a piece is.
_UNKNOWN_PENALTY = 10.0
#: About what a dictionary needs for an entry, besides the word and its ids.
_ENTRY_BYTES = 100
_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")


@dataclass
class Pieces:
    """A vocabulary: pieces as bytes, log scores, ids of the 256 byte pieces, and the trie."""

    texts: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def vocabulary(pieces: dict[str, float], byte_pieces: dict[int, int], ids: dict[str, int]) -> Pieces:
    """Build the trie from ordinary pieces with their log scores, byte pieces and all ids."""
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError("a piece reaches across the start of a word")
    size = max([*ids.values(), *byte_pieces.values()]) + 1
    texts, scores = [b""] * size, np.zeros(size)
    for piece, score in pieces.items():
        texts[ids[piece]] = piece.replace(MARKER, " ").encode()
        scores[ids[piece]] = score
    byte_ids = np.array([byte_pieces[b] for b in range(256)])
    for b, id_ in byte_pieces.items():
        texts[id_] = bytes([b])
    return Pieces(texts, scores, byte_ids, *_double_array({piece.encode(): ids[piece] for piece in pieces}))


def read_model(path: str) -> Pieces:
    """The vocabulary of a SentencePiece file whose pieces are scored by rank.

    Such scores are the negated order of merging. Frequencies fall about as one over the rank,
    so the logarithm of the rank, negated, serves as the log score.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    scores = {piece: -float(np.log(2 - model.get_score(i))) for piece, i in ids.items()}
    return vocabulary(scores, {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}, ids)


def _double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays in which byte ``c`` leads from state ``s`` to ``t = base[s] + c`` if ``check[t] == s``."""
    trie: dict = {}
    for key, id_ in keys.items():
        node = trie
        for c in key:
            node = node.setdefault(c, {})
        node[-1] = id_
    size = 1 << 20
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    todo, free = [(0, trie)], 1
    while todo:
        state, node = todo.pop()
        value[state] = node.get(-1, -1)
        steps = sorted(c for c in node if c >= 0)
        if not steps:
            continue
        free = used.index(0, free)
        slot = max(free, steps[0])
        while True:
            slot = used.index(0, slot)
            start = slot - steps[0]
            if start + 256 >= len(used):
                base, check, value = (np.r_[a, np.full(len(a), fill, np.int32)] for a, fill in ((base, 0), (check, -1), (value, -1)))
                used += bytearray(len(used))
            if not any(used[start + c] for c in steps):
                break
            slot += 1
        base[state] = start
        for c in steps:
            used[start + c] = 1
            check[start + c] = state
            todo.append((start + c, node[c]))
    last = len(used) - used[::-1].index(1) + 256
    return base[:last], check[:last], value[:last]


def segment(words: list[str], model: Pieces) -> list[bytes]:
    """The ids of each word's best segmentation, as the bytes of 32-bit integers."""
    parts = [word.encode("utf-8", "surrogatepass") for word in words]
    size = np.array([len(part) for part in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    first = np.cumsum(size) - size
    word = np.repeat(np.arange(len(words)), size)
    end = (first + size)[word]
    start, stop, piece = _matches(data, end, model)

    # The nodes of word w are its byte positions and its end, shifted by w.
    source, target = start + word[start], stop + word[start]
    depth = stop - first[word[start]]
    order = np.argsort(depth * (len(data) + len(words)) + target, kind="stable")
    source, target, depth, piece, start, stop = (a[order] for a in (source, target, depth, piece, start, stop))
    lowest = model.scores.min() - _UNKNOWN_PENALTY
    gain = np.where(piece >= 0, model.scores[piece], lowest)
    best, back = np.full(len(data) + len(words), -np.inf), np.zeros(len(data) + len(words), np.int64)
    best[first + np.arange(len(words))] = 0
    cuts = np.flatnonzero(np.r_[True, depth[1:] != depth[:-1]])
    for a, b in zip(cuts, np.r_[cuts[1:], len(depth)]):
        score = best[source[a:b]] + gain[a:b]
        groups = np.flatnonzero(np.r_[True, target[a + 1 : b] != target[a : b - 1]])
        top = np.maximum.reduceat(score, groups)
        best[target[a + groups]] = top
        winners = np.flatnonzero(score == np.repeat(top, np.diff(np.r_[groups, b - a])))[::-1]
        back[target[a + winners]] = a + winners

    at, active, path = first + size + np.arange(len(words)), np.arange(len(words)), []
    while len(active):
        step = back[at[active]]
        path.append(np.stack([active, step]))
        at[active] = source[step]
        active = active[at[active] > first[active] + active]
    owner, step = np.concatenate(path[::-1], axis=1) if path else np.zeros((2, 0), np.int64)
    step, owner = step[(order := np.argsort(owner, kind="stable"))], owner[order]

    # A character without a piece becomes one piece per byte.
    width = np.where(piece[step] >= 0, 1, stop[step] - start[step])
    begin = np.cumsum(width) - width
    within = np.arange(width.sum()) - np.repeat(begin, width)
    step_of = np.repeat(step, width)
    ids = np.where(piece[step_of] >= 0, piece[step_of], model.byte_ids[data[np.minimum(start[step_of] + within, len(data) - 1)]])
    ids = ids.astype(np.int32).tobytes()
    until = np.cumsum(np.bincount(owner, width, len(words))).astype(np.int64) * 4
    return [ids[a:b] for a, b in zip(np.r_[0, until[:-1]], until)]


def _matches(data: np.ndarray, end: np.ndarray, model: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and id of every piece in the data; id -1 for characters that are no piece."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    length = np.diff(np.r_[at, len(data)])
    single = np.zeros(len(data), bool)
    found, start, state, depth = [], at, np.zeros(len(at), np.int32), 0
    lengths = np.zeros(len(data), np.int64)
    lengths[at] = length
    while len(start):
        following = model.base[state] + data[start + depth]
        alive = model.check[following] == state
        start, state = start[alive], following[alive]
        depth += 1
        ids = model.value[state]
        is_piece = ids >= 0
        found.append((start[is_piece], start[is_piece] + depth, ids[is_piece]))
        single[start[is_piece & (lengths[start] == depth)]] = True
        inside = start + depth < end[start]
        start, state = start[inside], state[inside]
    alone = ~single[at]
    found.append((at[alone], at[alone] + length[alone], np.full(alone.sum(), -1, np.int32)))
    return tuple(np.concatenate(c) for c in zip(*found))


class Encoder:
    """Encodes texts, remembering the words it has seen."""

    def __init__(self, model: Pieces):
        self.model, self.known, self.bytes = model, {}, 0

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids; an empty text has none."""
        split = [_WORD.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        if self.bytes > REMEMBERED_BYTES:
            self.known, self.bytes = {}, 0
        new = sorted(set().union(*split).difference(self.known))
        if new:
            self.known.update(zip(new, segment(new, self.model)))
        found = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del self.known[word]
            else:
                self.bytes += getsizeof(word) + getsizeof(self.known[word]) + _ENTRY_BYTES
        return found


def decode(ids: np.ndarray, model: Pieces) -> str:
    """The text of a sequence of ids. Byte pieces that are not valid UTF-8 become U+FFFD."""
    return b"".join(map(model.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model: Pieces) -> DataFrame:
    """``doc_id``, ``ids``, their number, and whether decoding them gives the text back.

    One row for each row of ``docs``, also for repeated ones. NULL is an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in bounded(batches):
            texts = strings(batch)
            ids = encoder.encode(texts)
            same = [decode(own, encoder.model) == text for own, text in zip(ids, texts)]
            sizes = np.array([len(own) for own in ids])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(np.concatenate(ids)))
            yield pa.record_batch(
                [batch.column("doc_id"), lists, pa.array(sizes.astype(np.int32)), pa.array(same)],
                ["doc_id", "ids", "n_ids", "restored"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, n_ids int, restored boolean")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` encoded with the vocabulary in ``TOKENIZER_DIR``."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
