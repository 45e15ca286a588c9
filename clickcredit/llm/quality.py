"""Document quality by a generalised additive model with pairwise interactions.

A text's score is the sum of one table entry per feature and one per chosen pair of
features. Boosting visits the features in turn, fits a shallow tree to what the model still
gets wrong, and adds the tree's values to that feature's table. Each table can thus be read
by itself, and scoring is a few array additions per text. Tables are learned from a bounded
sample of labelled texts; Spark computes the features of all texts in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.language import held_out
from clickcredit.llm.texts import bounded, encode, strings, word_hashes

#: At most about so many labelled texts are used to learn a model.
SAMPLE_TEXTS = 20_000
#: A text with at least this score is good.
GOOD = 0.3
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE = 200, 0.1

FEATURES = [
    "log_words", "word_length", "upper_share", "symbol_share", "digit_share", "wide_share", "space_share",
    "repeated_words", "distinct_words", "line_length", "top_symbol_share", "symbols_per_word", "sentence_ends",
]


def features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    data, starts = encode(texts)
    at = starts[:-1]
    size = np.maximum(np.diff(starts) - 1, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, at, dtype=np.int64) / size

    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122)
    digit = (data >= 48) & (data <= 57)
    wide = data >= 128
    space = (data == 32) | (data == 10)
    symbol = ~(upper | lower | digit | wide | space)
    marks = [share(data == ord(mark)) for mark in "!?*#$%&|@=<>~_/\\-"]
    stops = share(np.isin(data, [ord("."), ord(",")]))
    lines = np.add.reduceat(data == 10, at, dtype=np.int64)

    hashes, first = word_hashes(texts)
    words = np.diff(first)
    again = np.zeros(len(hashes) + 1)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else again[2:]
    repeated = again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]
    some = np.maximum(words, 1)
    distinct = _distinct_in_windows(hashes, first) / some
    table = np.stack(
        [
            np.log1p(words), size * (1 - share(space) - share(symbol)) / some, share(upper) / np.maximum(share(upper | lower), 1e-9),
            share(symbol), share(digit), share(wide), share(space), repeated / some, distinct, size / np.maximum(lines, 1),
            np.max(marks, axis=0), size * (share(symbol) - stops) / some, size * stops / some,
        ],
        axis=1,
    )
    table[np.diff(starts) <= 1] = 0
    return table


def _distinct_in_windows(hashes: np.ndarray, first: np.ndarray, width: int = 64) -> np.ndarray:
    """Per text, the number of distinct words in each window of ``width`` words, summed.

    Unlike the number of distinct words, it is in proportion to the text's length.
    """
    words = np.diff(first)
    starts = np.r_[0, np.cumsum(-(-words // width))]
    window = np.repeat(starts[:-1], words) + (np.arange(len(hashes)) - np.repeat(first[:-1], words)) // width
    found = np.unique((window.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    return np.diff(np.searchsorted(found >> np.uint64(40), starts.astype(np.uint64)))


@dataclass(frozen=True)
class QualityModel:
    edges: list[np.ndarray]  # per feature, the upper bounds of its bins
    base: float
    single: np.ndarray  # (features, BINS)
    pairs: list[tuple[int, int]]
    double: np.ndarray  # (pairs, PAIR_BINS * PAIR_BINS)

    def bins(self, table: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, table[:, k]) for k, edges in enumerate(self.edges)], axis=1)

    def score(self, table: np.ndarray) -> np.ndarray:
        bins = self.bins(table)
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), values in zip(self.pairs, self.double):
            total += values[_pair_bins(bins, a, b)]
        return 1 / (1 + np.exp(-total))


def _pair_bins(bins: np.ndarray, a: int, b: int) -> np.ndarray:
    step = BINS // PAIR_BINS
    return bins[:, a] // step * PAIR_BINS + bins[:, b] // step


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Step values of a shallow tree over ordered bins, from each bin's summed gradient and weight."""
    cuts = [0, len(gradient)]
    g, w = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(weight)]
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    while len(cuts) <= leaves:
        gains = [
            (worth(a, c) + worth(c, b) - worth(a, b), c) for a, b in zip(cuts[:-1], cuts[1:]) for c in range(a + 1, b)
        ]
        gain, cut = max(gains, default=(0, 0))
        if gain <= 1e-9:
            break
        cuts = sorted([*cuts, cut])
    values = [(g[b] - g[a]) / (w[b] - w[a] + 1.0) for a, b in zip(cuts[:-1], cuts[1:])]
    return np.repeat(values, np.diff(cuts))


def fit(table: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn the tables from feature rows and labels 0 or 1. Without rows, every score is a half."""
    n_features = table.shape[1]
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) if len(column) else np.zeros(0) for column in table.T]
    model = QualityModel(edges, 0.0, np.zeros((n_features, BINS)), [], np.zeros((0, PAIR_BINS**2)))
    if not len(good):
        return model
    mean = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    bins, total, single = model.bins(table), np.full(len(good), base), model.single
    for _ in range(ROUNDS):
        for k in range(n_features):
            chance = 1 / (1 + np.exp(-total))
            step = RATE * _tree(
                np.bincount(bins[:, k], good - chance, BINS), np.bincount(bins[:, k], chance * (1 - chance), BINS)
            )
            single[k] += step
            total += step[bins[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cell, chance = _pair_bins(bins, a, b), 1 / (1 + np.exp(-total))
        return cell, np.bincount(cell, good - chance, PAIR_BINS**2), np.bincount(cell, chance * (1 - chance), PAIR_BINS**2)

    def gain(pair: tuple[int, int]) -> float:
        _, gradient, weight = grid(*pair)
        return float((gradient**2 / (weight + 1)).sum())

    pairs = sorted(combinations(range(n_features), 2), key=gain, reverse=True)[:PAIRS]
    double = np.zeros((len(pairs), PAIR_BINS**2))
    for _ in range(ROUNDS // 4):
        for k, pair in enumerate(pairs):
            cell, gradient, weight = grid(*pair)
            order = np.argsort(gradient / (weight + 1))  # a tree over cells in order of their error
            step = np.zeros(PAIR_BINS**2)
            step[order] = RATE * _tree(gradient[order], weight[order])
            double[k] += step
            total += step[cell]
    return QualityModel(edges, base, single, pairs, double)


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn from about ``sample_texts`` documents with a non-NULL ``quality`` in ``labels``."""
    labels = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = min(1.0, sample_texts / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def run(batches):
        for batch in bounded(batches):
            table = features(strings(batch))
            yield pa.record_batch([batch.column("quality").cast(pa.float64()), pa.array(list(table))], ["quality", "features"])

    rows = docs.select("doc_id", "text").join(labels, "doc_id").select("text", "quality")
    rows = rows.mapInArrow(run, "quality double, features array<double>").toArrow()
    # Sorted rows: the sums, and so the model, do not depend on the order in which tasks end.
    table = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    good = rows["quality"].to_numpy()
    order = np.lexsort([good, *table.T])
    return fit(table[order], good[order])


def assess(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every text; NULL counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in bounded(batches):
            scores = shared.value.score(features(strings(batch)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a score of at least ``GOOD``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in bounded(batches):
            yield batch.filter(pa.array(shared.value.score(features(strings(batch))) >= GOOD))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, by a model of the labelled rows not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = assess(docs, train(docs, labels.where(~held_out())))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
