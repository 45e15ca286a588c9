"""Byte-level BPE encoding and decoding in linear time, with the ids that ``tiktoken`` gives.

Merging a word's bytes by rank ends in a run of tokens in which every two neighbours *fit*:
merging their bytes alone gives these two tokens again. No other run of tokens of the word has
this property. So a word is encoded by trying the longest token first, as long as it fits the one
before it, and stepping back where nothing fits. A position from which no way leads on is never
tried again, which bounds the work by the word's length. Fitting is remembered per pair of tokens,
and whole encodings per word.

Bytes are handled as Latin-1 text, so that a trie of strings can hold them.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.texts import bounded, strings

#: Splits a text into the words that are encoded separately.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A process remembers up to twice so many words, and only those of at most so many characters.
KNOWN_WORDS, WORD_CHARS = 300_000, 64


@lru_cache(maxsize=1)
def _stand_ins() -> dict[int, str]:
    """A letter, digit or sign for each character that ``tiktoken`` takes for one and ``regex`` does not.

    The libraries may follow different versions of Unicode, which differ in recently added letters.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    kinds = {}
    for kind, stand_in in ((r"\p{L}", "a"), (r"\p{N}", "0")):
        only = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single_bytes, special_tokens={})
        theirs, ours = set(only.decode(only.encode_ordinary(every))), set(regex.findall(kind, every))
        kinds |= {ord(char): "☃" for char in ours - theirs if ord(char) not in kinds}
        kinds |= {ord(char): stand_in for char in theirs - ours}
    return kinds


def words(text: str) -> list[str]:
    """The parts of the text that are encoded separately, as ``tiktoken`` splits it."""
    if text.isascii() or ord(max(text)) < min(_stand_ins(), default=0):
        return _SPLIT.findall(text)
    seen = text.translate(_stand_ins())
    return [text[found.start() : found.end()] for found in _SPLIT.finditer(seen)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class _Known(dict):
    """Encodings of the words met lately: the newest, and as many before them."""

    def __init__(self, encoder: Encoder):
        self.encoder, self.older = encoder, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            tokens = self.encoder._tokens(word.encode().decode("latin-1"))
            ids = array("i", map(self.encoder.ids.__getitem__, tokens)).tobytes()
        if len(word) <= WORD_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Encodes texts with a vocabulary of ``ranks``, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if missing := [b for b in range(256) if chr(b) not in self.ids]:
            raise ValueError(f"the vocabulary lacks the bytes {missing}")
        self.most = max(map(len, self.ids))
        self.trie = ahocorasick.Automaton()
        for token, id_ in self.ids.items():
            self.trie.add_word(token, id_)
        self.fitting = lru_cache(1 << 19)(self._fitting)
        self.shorter = lru_cache(1 << 18)(self._shorter)
        self.halves = lru_cache(None)(self._halves)
        self.known = _Known(self)

    def encode(self, text: str) -> bytes:
        """Ids of the text as 32-bit integers; strings of special tokens are ordinary text."""
        return b"".join(map(self.known.__getitem__, words(text)))

    def _tokens(self, word: str) -> list[str]:
        """The tokens of a word's bytes, which merging them by rank would give."""
        if word in self.ids:
            return [word]
        fitting, longest, most = self.fitting, self._longest, self.most
        found = [""]
        dead: set[int] = set()  # positions from which the rest can't be encoded
        at, end, token = 0, len(word), longest(word[:most])
        while at < end:
            last = found[-1]
            token = fitting(last, token)
            while at + len(token) in dead:
                token = fitting(last, self.shorter(token))
            if token:
                found.append(token)
                at += len(token)
                token = longest(word[at : at + most])
            else:
                dead.add(at)
                token = found.pop()
                at -= len(token)
        return found[1:]

    def _longest(self, ahead: str) -> str:
        """The longest token that ``ahead`` begins with."""
        # The trie also knows the beginnings of tokens that do not end here.
        begun = ahead[: self.trie.longest_prefix(ahead)]
        return begun if begun in self.ids else self.shorter(begun)

    def _shorter(self, token: str) -> str:
        """The longest token that ``token`` begins with, other than itself."""
        return next((token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), "")

    def _fitting(self, last: str, token: str) -> str:
        """The longest beginning of ``token`` (or all of it) that is a token and fits ``last``."""
        while token and not self._fits(last, token):
            token = self.shorter(token)
        return token

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the bytes of both by rank gives exactly these two tokens.

        Merges are undone from the latest to the earliest. The tokens fit unless, at some point,
        joining what then stood on both sides of the seam had its turn before the merge undone.
        """
        if len(right) > 1 and self.halves(right) is None:
            return False
        turn = len(self.ids)
        while left:
            if self.ids.get(left + right, turn) < turn:
                return False
            ranks = [self.ids[token] if len(token) > 1 else -1 for token in (left, right)]
            if max(ranks) < 0:
                break
            if ranks[0] > ranks[1]:
                turn, left = ranks[0], self.halves(left)[1]
            else:  # of equal ranks the one further left comes first
                turn, right = ranks[1] + 1, self.halves(right)[0]
        return True

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two parts that merging joins last to give the token; None if merging never gives it."""
        parts = list(token)
        while len(parts) > 2:
            ranks = [self.ids.get(a + b, len(self.ids)) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == len(self.ids):
                return None
            k = ranks.index(lowest)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], parts[1]


class LibraryEncoder:
    """The same ids from ``tiktoken``, which is faster.

    A text with a very long run of white space overflows its stack; ``Encoder`` takes such texts.
    """

    _long_run = regex.compile(r"\s{20000}")

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.library = tiktoken.Encoding("corpus", pat_str=_SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= 20_000 and self._long_run.search(text):
            return np.frombuffer(encoder_for(self.ranks).encode(text), np.int32)
        return self.library.encode_to_numpy(text, disallowed_special=()).view(np.int32)


_latest: list = []


def encoder_for(ranks: dict[bytes, int]) -> Encoder:
    """The encoder of a vocabulary; a process keeps the latest one with all it remembers."""
    if not _latest or _latest[0] is not ranks:
        _latest[:] = ranks, Encoder(ranks)
    return _latest[1]


class Decoder:
    """Turns ids back into the bytes they stand for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = np.full(max(ranks.values()) + 1, None, object)
        for token, id_ in ranks.items():
            self.tokens[id_] = token

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``; the ids of a NULL or empty text are an empty array.

    With ``decode``, the ids are decoded again in the same pass, as ``decode_ids`` does. Every row
    gives one row: repeated rows and NULL ids stay as they are. Other columns are not read. An empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        encoder, decoder = encoder_for(shared.value), Decoder(shared.value)
        for batch in bounded(batches):
            each = [np.frombuffer(encoder.encode(text), np.int32) for text in strings(batch)]
            ends = np.cumsum([0, *map(len, each)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(each)))
            columns = {"doc_id": batch.column("doc_id"), "ids": ids}
            if decode:
                columns["decoded"] = pa.array(map(decoder.decode, each), pa.binary())
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + ", decoded binary" * decode
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that each row's ``ids`` stand for; none for NULL ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.flatten().to_numpy(), np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))]
            decoded = pa.array([decoder.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": ids, "decoded": decoded})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids, and of the bytes they decode to, with the vocabulary for many languages."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks, decode=True)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
