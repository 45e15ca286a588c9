"""Find licence texts inside documents.

MinHash values are taken over overlapping windows of every text, at several widths; a
template is hashed like a window of the narrowest width that holds it. A window around a
template then shares at least half of their common shingles with it, and at that similarity at
least one of the ``BANDS`` bands agrees with probability 0.999. What the bands retrieve is only
a candidate: the share of the template's shingles that the text really contains around the
window decides. Where several templates match one place, such as versions of one licence, only
the best stays: the one with most shingles found, less those missing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickcredit.llm.licence_texts import TEMPLATES
from clickcredit.llm.texts import bounded, shingle_hashes, strings

SHINGLE_WORDS = 3
#: A template is found where the text holds at least this share of its shingles.
CONTAINED = 0.8
BANDS, BAND_ROWS = 24, 2
NARROWEST = 4
_FLAG_BITS = 16


def _factors() -> np.ndarray:
    return np.random.default_rng(31).integers(1, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def _band_key(band: int, width: int, values: list[np.ndarray]) -> np.ndarray:
    key = np.uint64(band * 1_000_003 + width)
    for value in values:
        key = (key ^ value) * np.uint64(0x9E3779B97F4A7C15)
    return key ^ (key >> np.uint64(29))


@dataclass
class Templates:
    """Names, sorted shingle sets and, per window width, the band keys with their templates."""

    names: list[str]
    sets: list[np.ndarray]
    keys: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]

    @classmethod
    def of(cls, texts: list[tuple[str, str]]) -> Templates:
        hashes, first = shingle_hashes([text for _, text in texts], SHINGLE_WORDS)
        sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
        widths = [NARROWEST]
        while widths[-1] < max(map(len, sets)):
            widths.append(2 * widths[-1])
        own = np.array([next(w for w in widths if w >= len(s)) for s in sets])
        low = np.array([((s >> np.uint64(32)).astype(np.uint32)[:, None] * _factors()).min(axis=0) for s in sets])
        keys = {}
        for width in widths:
            at = np.flatnonzero(own == width)
            keys[width] = []
            for band in range(BANDS):
                key = _band_key(band, width, [low[at, k].astype(np.uint64) for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS)])
                flags = np.zeros(1 << _FLAG_BITS, bool)
                flags[key & np.uint64((1 << _FLAG_BITS) - 1)] = True
                order = np.argsort(key)
                keys[width].append((flags, key[order], at[order]))
        return cls([name for name, _ in texts], sets, keys)


def _candidates(hashes: np.ndarray, templates: Templates) -> set[tuple[int, int, int]]:
    """``(width, first shingle, template)`` of the windows whose bands agree with a template's."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    found: set[tuple[int, int, int]] = set()
    factors = _factors()
    last = np.uint32(0xFFFFFFFF)
    for band in range(BANDS):
        # lows[k][i] is the least value in the window that starts at i * step
        lows = []
        for factor in factors[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
            low = np.r_[short * factor, np.full(NARROWEST, last)]
            for shift in (1, 2):
                low = np.minimum(low[:-shift], low[shift:])
            lows.append(low)
        step = 1
        for width, keys in templates.keys.items():
            if width > NARROWEST:
                # the next width joins a window and the one after it, and keeps every second
                lows = [np.minimum(low, np.r_[low[4:], np.full(min(4, len(low)), last)])[::2] for low in lows]
                step *= 2
            flags, known, owner = keys[band]
            if not len(known):
                continue
            key = _band_key(band, width, [low.astype(np.uint64) for low in lows])
            for at in np.flatnonzero(flags[key & np.uint64(len(flags) - 1)]):
                a, b = np.searchsorted(known, key[at]), np.searchsorted(known, key[at], side="right")
                found.update((width, int(at) * step, int(template)) for template in owner[a:b])
    return found


def find_licences(texts: list[str], templates: Templates) -> list[tuple[int, int, float]]:
    """``(text, template, share)`` for every template that is the best match of a place, with its best share."""
    hashes, first = shingle_hashes(texts, SHINGLE_WORDS)
    places: dict[int, set[tuple[float, int, int, int, float]]] = {}
    if len(hashes):
        for width, start, template in _candidates(hashes, templates):
            # a window may reach into following texts: look at each text that it touches
            text = int(np.searchsorted(first, start, side="right")) - 1
            while text < len(texts) and first[text] < start + width:
                low = max(first[text], start - width)
                near = hashes[low : min(first[text + 1], start + 2 * width)]
                known = templates.sets[template]
                share = float(np.isin(known, near).mean())
                if share >= CONTAINED:
                    begin, end = _place(np.isin(near, known), len(known))
                    gain = (2 * share - 1) * len(known)
                    places.setdefault(text, set()).add((gain, template, int(low + begin), int(low + end), share))
                text += 1
    best: dict[tuple[int, int], float] = {}
    for text, found in places.items():
        taken: list[tuple[int, int, int]] = []
        for _, template, begin, end, share in sorted(found, key=lambda place: (-place[0], place[1:])):
            if all(2 * (min(end, b) - max(begin, a)) <= end - begin for a, b, other in taken if other != template):
                taken.append((begin, end, template))
                best[text, template] = max(best.get((text, template), 0.0), share)
    return [(text, template, share) for (text, template), share in sorted(best.items())]


def _place(held: np.ndarray, size: int) -> tuple[int, int]:
    """Where the run of about ``size`` shingles lies that holds most of a template's."""
    length = min(len(held), size + size // 4)
    total = np.r_[0, np.cumsum(held)]
    start = int(np.argmax(total[length:] - total[: len(total) - length]))
    inside = np.flatnonzero(held[start : start + length])
    return start + int(inside[0]), start + int(inside[-1]) + 1


def scan_licences(docs: DataFrame, texts: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per document and template found in it: ``doc_id``, ``licence``, ``template`` and ``share``.

    Of templates that match the same place, only the best is reported.
    ``template`` is the position in ``texts``. NULL and empty texts contain none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates.of(texts))

    def run(batches):
        for batch in bounded(batches):
            found = find_licences(strings(batch), shared.value)
            text, template, share = zip(*found) if found else ((), (), ())
            yield pa.record_batch(
                [
                    batch.column("doc_id").take(pa.array(text, pa.int64())),
                    pa.array([shared.value.names[t] for t in template], pa.string()),
                    pa.array(template, pa.int32()),
                    pa.array(share, pa.float64()),
                ],
                ["doc_id", "licence", "template", "share"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, licence string, template int, share double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts in every row of ``documents``."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
