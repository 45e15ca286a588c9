"""Language of whole texts: multinomial naive Bayes over hashed character n-grams.

Every run of one to three characters of the lower-cased text is hashed into a bucket;
anything that is no letter counts as a space. Spark counts the buckets per language over
a bounded sample of labelled texts, in which rare languages get as many texts as common ones
where they have them. The matrix of log-probabilities has a fixed number of buckets, so
broadcasting it costs the same at any size of input. A batch of texts is scored from the
different buckets that each text holds, with their counts.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.texts import bounded, strings

BUCKETS = 1 << 16
N_GRAM = 3
#: At most about so many labelled texts are counted for a model, the same number for each language.
SAMPLE_TEXTS = 10_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (languages, buckets): log-probability of a bucket in a language
    prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of all texts, plus ``BUCKETS`` times its text's index; each text's letters.

    A text counts with a space after it. No n-gram reaches from a text into the next.
    """
    parts = [text.lower() + " " for text in texts]
    sizes = np.array([len(part) for part in parts])
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint32), sizes)
    gram, found = codes * np.uint32(0x9E3779B1), []
    for n in range(N_GRAM):
        if n:
            gram = (gram[:-1] ^ (gram[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[n:] * np.uint32(0xC2B2AE35)
        bucket = ((gram ^ (gram >> np.uint32(13))) * np.uint32(0x27D4EB2F)) >> np.uint32(16)
        found.append((owner[: len(gram)] * np.uint32(BUCKETS) + bucket)[owner[: len(gram)] == owner[n:]])
    return np.concatenate(found), np.add.reduceat(letter, np.cumsum(sizes) - sizes, dtype=np.int64)


def _slices(batches):
    """Batches of so few rows that a text's index and a bucket fit in 32 bits together."""
    for batch in bounded(batches):
        for start in range(0, batch.num_rows, BUCKETS):
            yield batch.slice(start, BUCKETS)


def _count(batches, languages: list[str]):
    """Bucket counts of one task, per language."""
    counts = np.zeros((len(languages), BUCKETS), np.int64)
    for batch in _slices(batches):
        names = np.array(batch.column("lang").to_pylist())
        texts = strings(batch)
        for k, name in enumerate(languages):
            own = [texts[i] for i in np.flatnonzero(names == name)]
            if own:
                counts[k] += np.bincount(_buckets(own)[0] % BUCKETS, minlength=BUCKETS)
    lang, bucket = np.nonzero(counts)
    yield pa.record_batch(
        [pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(counts[lang, bucket])],
        ["lang", "bucket", "n"],
    )


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from the ``text`` and non-NULL ``lang`` of about ``sample_texts`` rows of ``docs``.

    The model knows only languages of which it has seen a text with letters. Without any, it
    calls every text ``und``. Repeated rows count as often as they occur.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    totals = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0))
    # Of a rare language all texts are taken, of the others equally many.
    each = -(-sample_texts // len(languages))
    share = F.create_map(*[F.lit(v) for name in languages for v in (name, int(min(1.0, each / totals[name]) * 1_000_000) + 1)])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share[F.col("lang")])
    rows = (
        sample.repartition(16)
        .mapInArrow(lambda it: _count(it, languages), "lang int, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), BUCKETS))
    counts[rows["lang"].to_numpy(), rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    seen = np.flatnonzero(counts.any(axis=1))
    counts = counts[seen] + 0.5
    known = np.array([totals[languages[k]] for k in seen], float)
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel([languages[k] for k in seen], weights, np.log(known / known.sum()))


def _predict(batch: pa.RecordBatch, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Language and its posterior probability for each text of the batch."""
    names = np.full(batch.num_rows, UNKNOWN, object)
    scores = np.zeros(batch.num_rows)
    if model.languages:
        grams, letters = _buckets(strings(batch))
        grams.sort()
        first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
        times = np.diff(np.r_[first, len(grams)])
        text, bucket = np.divmod(grams[first], np.uint32(BUCKETS))
        starts = np.searchsorted(text, np.arange(batch.num_rows, dtype=np.uint32))
        total = np.stack([np.add.reduceat(weights[bucket] * times, starts) for weights in model.weights], axis=1) + model.prior
        best = total.argmax(axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = letters > 0
        names[known] = np.array(model.languages, object)[best[known]]
        scores[known] = posterior[known]
    return names, scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text, one row for each row of ``docs``.

    A NULL text, and one without letters, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in _slices(batches):
            names, scores = _predict(batch, shared.value)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that are in no language, the others with ``lang`` as predicted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in _slices(batches):
            names, _ = _predict(batch, shared.value)
            at = batch.schema.get_field_index("lang")
            named = batch.set_column(at, batch.schema.field(at), pa.array(names, pa.string()))
            yield named.filter(pa.array(names != UNKNOWN))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, by a model of the rows not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
