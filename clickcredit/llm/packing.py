"""Pack tokenised documents into as few fixed-length sequences as possible.

A document longer than a sequence is cut into full pieces, the first of which may be
shorter. How the rest fits together depends only on how many pieces there are of each
length, at most one count per length. That small table is solved by bin completion
(``complete_bins``); its result is a short list of fillings with the number of times each is
used. Spark numbers the pieces of each length, and the number tells a piece its sequence and
place. The work on the driver is thus bounded by the sequence length, not by the data.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.llm.byte_pairs import LibraryEncoder
from clickcredit.llm.texts import bounded, strings
from clickcredit.session import materialize

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: The search for fewer sequences ends after looking at so many fillings; the best packing found stays.
SEARCH_STEPS = 8_000

Filling = tuple[tuple[int, ...], int]  # lengths in one sequence, and how many sequences hold them


def complete_bins(counts: np.ndarray, capacity: int, steps: int = SEARCH_STEPS) -> list[Filling]:
    """Fillings for ``counts[length]`` pieces of each length, in as few sequences as found.

    Branch and bound over completions of the largest piece left, starting from the packing that
    ``best_fit`` gives. Each branch adds an undominated filling for the room beside that piece, the
    tightest first, as often as the pieces allow. A branch ends when its waste rules out a packing
    better than the best one known; looser fillings can only waste more, so they go with it.
    """
    total = int(np.arange(len(counts)) @ counts)
    least = _sequences_needed(counts, capacity)
    best = best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    # Each branch: the fillings still to try, counts left, waste and sequences so far, and the fillings chosen.
    stack = [(_completions(counts, capacity), counts, 0, 0, None)] if total else []
    while stack and steps > 0 and fewest > least:
        fillings, left, waste, used, path = stack[-1]
        filling = next(fillings, None)
        steps -= 1
        if filling == ():
            continue
        # fewer than `fewest` sequences leave at most this much room unused
        if filling is None or waste + capacity - sum(filling) > (fewest - 1) * capacity - total:
            stack.pop()
            continue
        lengths, needed = np.unique(filling, return_counts=True)
        times = int((left[lengths] // needed).min())
        after = left.copy()
        after[lengths] -= times * needed
        waste, used, path = waste + times * (capacity - sum(filling)), used + times, (filling, times, path)
        if after.any():
            stack.append((_completions(after, capacity), after, waste, used, path))
        elif used < fewest:
            fewest, best = used, []
            while path:
                filling, times, path = path
                best.append((filling, times))
    return best


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Best-fit decreasing: each piece, the longest first, goes where it leaves the least room.

    Sequences that hold the same are one entry, so the work depends on the number of lengths only.
    """
    open_: dict[int, list[Filling]] = {capacity: []}  # by the room left
    for length in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[length])
        while pieces:
            room = min((r for r, held in open_.items() if r >= length and held), default=capacity)
            # A sequence with room for several stays the best fit until it is full.
            each = min(room // length, pieces)
            held, times = open_[room].pop() if open_[room] else ((), pieces)
            used = min(times, pieces // each)
            if times > used and room < capacity:
                open_[room].append((held, times - used))
            open_.setdefault(room - each * length, []).append((held + (length,) * each, used))
            pieces -= used * each
    return [filling for held in open_.values() for filling in held]


def _sequences_needed(counts: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half a sequence never share one, and small ones fill what these leave."""
    tokens = np.arange(len(counts)) * counts
    half, most = capacity // 2, 0
    for small in range(half + 1):
        alone = int(counts[capacity - small + 1 :].sum())
        medium = slice(half + 1, capacity - small + 1)
        room = int(counts[medium].sum()) * capacity - int(tokens[medium].sum())
        more = -(-(int(tokens[small : half + 1].sum()) - room) // capacity)
        most = max(most, alone + int(counts[medium].sum()) + max(more, 0))
    return most


def _completions(left: np.ndarray, capacity: int) -> Iterator[tuple[int, ...]]:
    """All undominated fillings of a sequence that hold the largest piece left, the tightest first.

    An empty one stands for each dominated filling met, so that the search can bound its steps.
    """
    free = left.copy()
    largest = int(np.flatnonzero(left)[-1])
    free[largest] -= 1
    room = capacity - largest
    sizes = [(int(size), int(free[size])) for size in np.flatnonzero(free[: room + 1])]
    # Bit t of reach[k] tells whether some of the k smallest sizes add up to t.
    mask, reach = (1 << (room + 1)) - 1, [1]
    for size, n in sizes:
        sums, step = reach[-1], 1
        n = min(n, room // size)
        while n:  # by powers of two, so that every number up to n is covered
            step = min(step, n)
            sums |= sums << (step * size) & mask
            n -= step
            step *= 2
        reach.append(sums)

    def adding_up(to: int, k: int) -> Iterator[tuple[int, ...]]:
        if not to:
            yield ()
            return
        if free[to] and sizes[k - 1][0] >= to:  # one piece fills the rest, so several would be dominated
            yield (to,)
            return
        for j in range(k - 1, -1, -1):
            size, n = sizes[j]
            for taken in range(min(n, to // size), 0, -1):
                if reach[j] >> (to - taken * size) & 1:
                    for rest in adding_up(to - taken * size, j):
                        yield (size,) * taken + rest

    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            for rest in adding_up(total, len(sizes)):
                yield () if _dominated(rest, room - total, free) else (largest, *rest)


def _dominated(filling: tuple[int, ...], spare: int, free: np.ndarray) -> bool:
    """Whether one more piece fits, or a piece that is left could replace smaller ones here.

    What it replaces then fits wherever that piece would have gone, so such a filling is never needed.
    """
    unused = free.copy()
    np.subtract.at(unused, list(filling), 1)
    if unused[1 : spare + 1].any():
        return True
    sums = {0: 0}  # sums of some of the pieces, and how many pieces at most
    for size in filling:
        for total, pieces in list(sums.items()):
            sums[total + size] = max(sums.get(total + size, 0), pieces + 1)
    # Several pieces may give way to one of the same length; one piece only to a longer one.
    return any(unused[total + (pieces == 1) : total + spare + 1].any() for total, pieces in sums.items() if total)


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and ids of a byte-level BPE tokenizer file, whose ids are in order of merging."""
    # The printable characters that such files use for the 256 bytes.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    special = {token["content"] for token in held["added_tokens"]}
    return {bytes(byte[c] for c in piece): id_ for piece, id_ in held["model"]["vocab"].items() if piece not in special}


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, turn long"


def token_pieces(docs: DataFrame, vocabulary: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens and its end token, cut into pieces of at most ``capacity``.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers. ``turn`` counts
    the pieces of the same length in the same ``task``. A NULL text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encoder = LibraryEncoder(shared.value)
        turns = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in bounded(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), strings(batch)):
                ids = np.append(encoder.encode(text), END_TOKEN).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(end - capacity, 0)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), task, turns[end - start]))
                    turns[end - start] += 1
            names = [part.split()[0] for part in _PIECES.split(", ")]
            kinds = [pa.int32() if name in ("piece", "task") else pa.int64() for name in names]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES)


def pack(docs: DataFrame, vocabulary: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: its document, ``start`` and ``length`` there, its sequence and ``offset`` in it.

    The offsets of a sequence have no gaps. An empty table gives an empty result.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity))
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length at most
        counts[row["length"]] = row["n"]
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(complete_bins(counts, capacity), capacity))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                length, turn, shift = (batch.column(name).to_numpy() for name in ("length", "turn", "shift"))
                sequence, offset = _place(slots.value, length, turn + shift)
                kept = [batch.column(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
                yield pa.record_batch([*kept, pa.array(sequence), pa.array(offset)], names)

    return pieces.join(shifts, ["length", "task"]).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def _slots(fillings: list[Filling], capacity: int) -> np.ndarray:
    """Per filling and length: length, first number of such a piece, how many a sequence holds, first sequence, offset."""
    rows, seen, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for lengths, times in fillings:
        offset = 0
        for length, held in _runs(lengths):
            rows.append((length, seen[length], held, sequence, offset))
            seen[length] += held * times
            offset += length * held
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _runs(lengths: tuple[int, ...]) -> Iterator[tuple[int, int]]:
    for length in sorted(set(lengths), reverse=True):
        yield length, lengths.count(length)


def _place(slots: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and numbers among their length."""
    sequence, offset = np.zeros_like(length), np.zeros_like(length)
    for size in np.unique(length):
        own = np.flatnonzero(length == size)
        a, b = np.searchsorted(slots[:, 0], [size, size + 1])
        row = slots[a + np.searchsorted(slots[a:b, 1], number[own], side="right") - 1]
        turn = number[own] - row[:, 1]
        sequence[own] = row[:, 3] + turn // row[:, 2]
        offset[own] = row[:, 4] + turn % row[:, 2] * size
    return sequence, offset


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` packed, with the byte-level tokenizer in ``TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary)
