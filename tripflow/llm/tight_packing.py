"""Packing whole documents into as few training sequences as possible.

Only documents longer than a sequence are cut. Which lengths share a sequence is
decided on the histogram of lengths, which has at most as many entries as a
sequence has tokens, however many documents there are. The configuration linear
program over it (a configuration is a set of lengths that fit together, and all
pieces must be covered by as few as possible) is solved by multiplicative weights:
lengths that lag behind grow dearer, and a knapsack over the prices names the next
configuration. Rounding leaves a few pieces of each length, which are placed best
fit. The tasks then look up the place of each piece by its length and number.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import encode_words, shared, slices, stored
from tripflow.llm.packing import CAPACITY, vocabulary_encoder

END_ID = 1
#: Lengths that one knapsack chooses from, drawn by how many pieces of them are left.
PRICED_LENGTHS = 64
#: How much dearer a length is that has all its pieces left when the others have none.
LAG_PRICE = 0.5
#: Share of the tokens that is left for the best fit.
ROUNDED_SHARE = 0.04
#: Bits of a piece's number among those of its length.
NUMBER_BITS = 48

Configurations = list[tuple[int, tuple[int, ...]]]


def fullest(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """Of the sets of items that fill the capacity best, the one with the highest price (a knapsack by size)."""
    best = np.full(capacity + 1, -np.inf)
    best[0] = 0
    taken = np.zeros((len(sizes), capacity + 1), bool)
    for k, (size, price) in enumerate(zip(sizes, prices, strict=True)):
        with_item = best[:-size] + price
        np.greater(with_item, best[size:], out=taken[k, size:])
        np.maximum(best[size:], with_item, out=best[size:])
    at = int(np.flatnonzero(best > -np.inf)[-1])
    chosen = []
    for k in reversed(range(len(sizes))):
        if taken[k, at]:
            chosen.append(k)
            at -= sizes[k]
    return chosen


def configurations(counts: np.ndarray, capacity: int = CAPACITY) -> tuple[Configurations, np.ndarray]:
    """Configurations with how often each is used, and the pieces per length that rounding leaves.

    ``counts`` holds the number of pieces of each length from 0. A configuration
    is used as often as the scarcest of its lengths lasts, so each one uses up a length.
    """
    sizes = np.flatnonzero(counts)
    wanted = counts[sizes].astype(np.float64)
    left, rng, found = counts[sizes].copy(), np.random.default_rng(0), []
    total = tokens = int(sizes @ left)
    while tokens > max(ROUNDED_SHARE * total, PRICED_LENGTHS * capacity):
        drawn = np.searchsorted(np.cumsum(left), rng.random(PRICED_LENGTHS) * left.sum(), side="right")
        drawn = np.unique(drawn)[::-1]
        prices = sizes[drawn] * np.exp(LAG_PRICE * (left[drawn] / wanted[drawn] - tokens / total))
        chosen = drawn[fullest(sizes[drawn], prices, capacity)]
        times = int(left[chosen].min())
        left[chosen] -= times
        tokens -= times * int(sizes[chosen].sum())
        found.append((times, tuple(sizes[chosen].tolist())))
    rest = np.zeros_like(counts)
    rest[sizes] = left
    return found, rest


def best_fit(counts: np.ndarray, capacity: int = CAPACITY) -> Configurations:
    """Pieces placed from the longest to the shortest, each where the least room stays; equal sequences at once."""
    by_room = {}  # sequences with the same room: how many have which lengths
    rooms = np.zeros(capacity + 1, bool)

    def add(room: int, times: int, lengths: tuple) -> None:
        by_room.setdefault(room, []).append((times, lengths))
        rooms[room] = True

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            fitting = np.flatnonzero(rooms[size:])
            if len(fitting):
                room = int(fitting[0]) + size
                times, lengths = by_room[room].pop()
                rooms[room] = bool(by_room[room])
                if times > left:
                    add(room, times - left, lengths)
                used, copies = min(times, left), 1
            else:
                room, lengths, copies = capacity, (), min(capacity // size, left)
                used = left // copies
            add(room - copies * size, used, (*lengths, *[size] * copies))
            left -= used * copies
    return [group for groups in by_room.values() for group in groups]


class Plan:
    """Where the pieces go, by their length and their number among those of that length."""

    def __init__(self, counts: np.ndarray, capacity: int = CAPACITY):
        counts = counts.copy()
        full = [(int(counts[capacity]), (capacity,))] if counts[capacity] else []
        counts[capacity] = 0
        found, rest = configurations(counts, capacity)
        placed, sequence, rows = Counter(), 0, []
        for times, lengths in full + found + best_fit(rest, capacity):
            offset = 0
            for size, copies in sorted(Counter(lengths).items()):
                rows.append(((size << NUMBER_BITS) + placed[size], sequence, copies, offset))
                placed[size] += times * copies
                offset += size * copies
            sequence += times
        self.sequences = sequence
        self.first, self.sequence, self.copies, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        key = (lengths << NUMBER_BITS) + numbers
        row = np.searchsorted(self.first, key, side="right") - 1
        turn, copy = np.divmod(key - self.first[row], self.copies[row])
        return self.sequence[row] + turn, self.offset[row] + copy * lengths


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of all documents in pieces, each with its task and its number among the task's pieces of its length."""
    types = {"doc_id": pa.int64(), "piece": pa.int64(), "start": pa.int64(), "length": pa.int64(),
             "task": pa.int64(), "number": pa.int64(), "ids": pa.binary()}

    def run(batches):
        from pyspark import TaskContext

        encode_vocabulary = vocabulary_encoder(tokenizer)
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in slices(batches):
            texts = pc.replace_substring(pc.fill_null(batch["text"], ""), "\n", " ")
            flat, counts = encode_words(texts, encode_vocabulary)
            rows, at = [], 0
            for name, count in zip(batch["doc_id"].to_pylist(), counts.tolist(), strict=True):
                ids = np.append(flat[at : at + count], end_id).astype("<u4")
                at += count
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    rows.append((name, piece, start, len(own), task, seen[len(own)], own.tobytes()))
                    seen[len(own)] += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, list(types))

    schema = ", ".join(f"{name} {'binary' if name == 'ids' else 'bigint'}" for name in types)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def pack_tightly(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` (``doc_id, text``) into as few sequences of up to ``capacity`` tokens as possible.

    Returns one row per piece of a document: ``doc_id``, ``piece`` from 0,
    ``start`` and ``length`` in tokens, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian 32-bit integers, the last one of a document being
    ``end_id``. Null and empty texts consist of the end id alone; repeated rows
    are packed each for itself; an empty table gives no pieces. ``tokenizer`` is a
    file that every worker can read. Its tokens must not reach across spaces.
    """
    pieces = stored(document_pieces(docs, tokenizer, end_id, capacity), "pieces")
    per_task = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length
        counts[row.length] = row.n
    plan = shared(docs.sparkSession, Plan(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row per task
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan().place(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = pieces.join(before, ["task", "length"]).withColumn("at", place("length", F.col("before") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "at.sequence_id", "at.offset", "ids")
