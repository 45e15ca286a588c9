"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Both tokenizers cut a text into runs of bytes. Two tokens are *linked* if their bytes overlap, and
the text falls into *groups* at the places where tokens of both end. How often two ids are linked
in the whole corpus tells which ids stand for each other.

All documents of a batch are walked in lockstep: one array holds the current token of each tokenizer
in every document, and each step emits their links and moves on whichever token ends first.
Documents that are through leave the arrays. Long documents are cut at common ends into stretches
that are walked side by side, so the number of steps does not grow with the longest text.

Counts of linked ids cover the corpus, so they grow with it. The ids linked most often, whose number
is bounded by ``HOT_PAIRS``, make up nearly all links; their counts go to every task. The counts
of all others are joined to the documents that hold them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.byte_pairs import LibraryEncoder
from clickcredit.llm.packing import read_vocabulary
from clickcredit.llm.texts import bounded, strings
from clickcredit.session import materialize, scratch_dir

#: Tokens that one document, or stretch of a long one, brings to the lockstep.
STRETCH = 128
#: Most counts that are sent to every task, at 17 bytes each.
HOT_PAIRS = 1 << 20
SLICE_BYTES = 1 << 19


@dataclass
class Tokens:
    """The tokens of several texts in a row: their ids, where each ends, and the first one of each text."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, each: list[np.ndarray], lengths: np.ndarray) -> Tokens:
        ids = np.concatenate([np.zeros(0, np.int32), *each])
        return cls(ids, np.cumsum(lengths[ids]), np.cumsum([0, *map(len, each)]))


def lockstep(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of texts whose bytes are the same in both.

    Returns the tokens of each link, in any order, and the tokens of both after which a group ends.
    """
    start_a, start_b = _stretches(a, b)
    at_a, at_b, stop = start_a[:-1], start_b[:-1], start_a[1:]
    left, right, ends_a, ends_b = [], [], [], []
    while len(at_a):
        left.append(at_a)
        right.append(at_b)
        end_a, end_b = a.ends[at_a], b.ends[at_b]
        cut = end_a == end_b
        ends_a.append(at_a[cut])
        ends_b.append(at_b[cut])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        # only a common end can be the last one
        if (over := at_a == stop).any():
            at_a, at_b, stop = at_a[~over], at_b[~over], stop[~over]
    none = np.zeros(0, np.int64)
    left, right, ends_a, ends_b = (np.concatenate([none, *steps]) for steps in (left, right, ends_a, ends_b))
    return left, right, np.sort(ends_a), np.sort(ends_b)


def _stretches(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The first tokens of all stretches: where texts begin, and after a common end in every ``STRETCH`` tokens."""
    same = np.searchsorted(b.ends, a.ends)
    after = np.flatnonzero(b.ends[same] == a.ends) + 1 if len(a.ends) else np.zeros(0, np.int64)
    after = after[np.diff(after // STRETCH, prepend=-1) > 0]
    start_a = np.unique(np.r_[a.first, after])
    return start_a, np.r_[0, same[start_a[1:] - 1] + 1]


@dataclass
class Pair:
    """Two tokenizers and the tables that lead from their ids to bytes."""

    ranks: dict[bytes, int]
    model: bytes

    def __post_init__(self):
        self.first = LibraryEncoder(self.ranks)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, id_ in self.ranks.items():
            tokens[id_] = token
        pieces = range(self.second.get_piece_size())
        texts = [self.second.id_to_piece(k) for k in pieces]
        bytes_ = [bytes([int(t[3:5], 16)]) if self.second.is_byte(k) else t.replace("▁", " ").encode() for k, t in zip(pieces, texts)]
        self.pieces = np.array([*bytes_, None], object)
        self.lengths = [np.array(list(map(len, held)), np.int64) for held in (tokens, bytes_)]
        # Written forms of the ids: inside a group and at the end of one.
        self.written = [
            [np.array([f"{k}{sign}" for k in range(len(held))], object) for sign in signs]
            for held, signs in ((tokens, ",|"), (bytes_, ",;"))
        ]

    def tokens(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """The tokens of each text after a space; none if a tokenizer does not keep the text's bytes."""
        found: tuple[list, list] = ([], [])
        none = np.zeros(0, np.int32)
        for text, second in zip(texts, self.second.encode(texts, num_threads=1)):
            second = np.array(second, np.int32)
            # The byte-level tokenizer keeps all bytes; the other one may normalise some.
            kept = text and b"".join(self.pieces[second]) == b" " + text.encode()
            found[0].append(self.first.encode(" " + text) if kept else none)
            found[1].append(second if kept else none)
        return Tokens.of(found[0], self.lengths[0]), Tokens.of(found[1], self.lengths[1])

    def groups(self, a: Tokens, b: Tokens, ends_a: np.ndarray, ends_b: np.ndarray) -> list[str]:
        """Each text's groups, written as the ids of both."""
        out = np.empty(len(a.ids) + len(b.ids), object)
        # Before a token stand its own tokenizer's and the other's: of earlier groups, for the second also of this one.
        for own, ends, others, (inside, last) in (
            (a, ends_a, np.r_[0, ends_b + 1], self.written[0]),
            (b, ends_b, np.r_[ends_a + 1, 0], self.written[1]),
        ):
            is_last = np.zeros(len(own.ids) + 1, bool)
            is_last[ends] = True
            group = np.cumsum(is_last[:-1]) - is_last[:-1]
            out[np.arange(len(own.ids)) + others[group]] = np.where(is_last[:-1], last[own.ids], inside[own.ids])
        first = a.first + b.first
        return ["".join(out[i:j])[:-1] for i, j in zip(first, first[1:])]


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def align(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> DataFrame:
    """Each row's numbers of tokens, groups and links, its ``groups`` as text, and how often it links which ids.

    ``pairs`` are the first tokenizer's id times 2**32 plus the second's, ``times`` the links of
    each. Texts that are NULL or empty, and texts whose bytes a tokenizer changes, have no tokens.
    Every row gives one row: repeated rows and NULL ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches):
        pair = Pair(*shared.value)
        for batch in bounded(batches, size=SLICE_BYTES):
            a, b = pair.tokens(strings(batch))
            left, right, ends_a, ends_b = lockstep(a, b)
            doc = np.searchsorted(a.first, left, side="right") - 1
            n_docs = len(a.first) - 1
            size = len(pair.lengths[1])
            # each document's pairs of ids in order, as one number
            keys, times = np.unique((doc * len(pair.lengths[0]) + a.ids[left]) * size + b.ids[right], return_counts=True)
            rest, second = np.divmod(keys, size)
            owner, first = np.divmod(rest, len(pair.lengths[0]))
            starts = pa.array(np.searchsorted(owner, np.arange(n_docs + 1)).astype(np.int32))
            columns = [
                batch.column("doc_id"),
                pa.array(np.diff(a.first)),
                pa.array(np.diff(b.first)),
                pa.array(np.diff(np.searchsorted(ends_a, a.first))),
                pa.array(np.bincount(doc, minlength=n_docs)),
                pa.array(pair.groups(a, b, ends_a, ends_b), pa.string()),
                pa.ListArray.from_arrays(starts, pa.array(first << 32 | second)),
                pa.ListArray.from_arrays(starts, pa.array(times.astype(np.int32))),
            ]
            yield pa.record_batch(columns, [part.split()[0] for part in _ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``pair`` of ids is linked in all documents, and whether that is the ``best`` of its second id."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("held")).select("held.*")
    counts = links.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    # One id has at most as many partners as the first tokenizer has ids.
    partners = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return counts.withColumn("best", F.col("count") == F.max("count").over(partners))


def with_link_counts(aligned: DataFrame, hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """``aligned`` without its pairs, with ``count_sum`` and ``n_best``.

    ``count_sum`` adds up the corpus-wide counts of a row's links, and ``n_best`` counts those whose
    count is the highest that their second id has. ``aligned`` is read several times, so it should
    be stored.
    """
    counts = materialize(link_counts(aligned))
    level = F.floor(F.log2("count") * 16)
    sizes = {r["level"]: r["n"] for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect()}
    lowest, held = max(sizes, default=0) + 1, 0
    while sizes.get(lowest - 1, 0) + held <= hot_pairs and lowest > 0:
        lowest -= 1
        held += sizes.get(lowest, 0)
    hot = counts.where(level >= lowest).toArrow().sort_by("pair")
    table = [hot[name].to_numpy() for name in ("pair", "count", "best")]
    shared = aligned.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        pairs, count, best = shared.value
        pairs, count, best = np.r_[pairs, -1], np.r_[count, 0], np.r_[best, False]
        for batch in batches:
            own, times = batch.column("pairs").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            starts = np.r_[0, np.cumsum(batch.column("pairs").value_lengths())]
            at = np.searchsorted(pairs[:-1], own)
            known = pairs[at] == own
            at[~known] = len(pairs) - 1
            sums = [np.diff(np.r_[0, np.cumsum(times * x[at])][starts]) for x in (count, best.astype(np.int64))]
            rare = np.r_[0, np.cumsum(~known)][starts].astype(np.int32)
            columns = {
                "count_sum": pa.array(sums[0]),
                "n_best": pa.array(sums[1]),
                "pairs": pa.ListArray.from_arrays(pa.array(rare), pa.array(own[~known])),
                "times": pa.ListArray.from_arrays(pa.array(rare), pa.array(times[~known])),
            }
            yield pa.record_batch([*(batch.column(c) for c in kept), *columns.values()], [*kept, *columns])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    stored = aligned.withColumn("_row", F.monotonically_increasing_id())
    kept.append("_row")
    schema = stored.select(*kept).schema.add("count_sum", "long").add("n_best", "long")
    scored = materialize(stored.mapInArrow(run, schema.add(aligned.schema["pairs"]).add(aligned.schema["times"])))
    rare = (
        scored.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("held"))
        .select("_row", F.col("held.pairs").alias("pair"), "held.times")
        .join(counts.where(level < lowest), "pair")
        .groupBy("_row")
        .agg(F.sum(F.col("times") * F.col("count")).alias("more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"))
    )
    added = {total: F.col(total) + F.coalesce(more, F.lit(0)) for total, more in (("count_sum", "more"), ("n_best", "more_best"))}
    return scored.drop("pairs", "times").join(rare, "_row", "left").withColumns(added).drop("_row", "more", "more_best")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document aligned between the byte-level and the SentencePiece tokenizer in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align(docs, read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), model)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    stored = scratch_dir(spark, f"alignment-{uuid4().hex}")
    aligned.withColumn("groups", digest).write.option("compression", "zstd").parquet(stored)
    return with_link_counts(spark.read.parquet(stored)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
