"""Arrow helpers shared by the text operators: bounded slices, words, hashes, stored tables."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.sinks import write_intermediate

#: Bytes of text worked on at once; bounds a task's memory whatever the batch holds.
SLICE_BYTES = 8_000_000
SLICE_ROWS = 4096


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Work above it is done once and survives the loss of an executor.
    """
    return write_intermediate(df, name)


def shared(spark: SparkSession, model: object) -> Callable[[], object]:
    """Broadcast ``model``; the function returned gives it back inside a task.

    Its classes travel with it, as workers need not have this package.
    """
    held = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(held.value)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of up to 4,096 rows and ``most`` bytes of text, or one row if it is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + most, side="right"))
            stop = min(max(start + 1, stop), start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, column: str = "text", most: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``work`` to bounded slices of ``df``; it returns the columns of ``schema`` by name."""

    def run(batches):
        for batch in slices(batches, column, most):
            yield pa.RecordBatch.from_pydict(work(batch))

    return df.mapInArrow(run, schema)


@dataclass
class Words:
    """The words of some texts: for each word its text's row and its place in ``vocabulary``."""

    n_texts: int
    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array

    def total(self, weights=None) -> np.ndarray:
        """Per text, the number of words, or the sum of the weights given per vocabulary entry."""
        if weights is None:
            return np.bincount(self.row, minlength=self.n_texts)
        values = np.asarray(weights, dtype=np.float64)[self.code]
        return np.bincount(self.row, values, minlength=self.n_texts)


def encode(lists: pa.ListArray, n_texts: int) -> Words:
    flat = lists.flatten().dictionary_encode()
    row = np.repeat(np.arange(n_texts), np.diff(np.asarray(lists.offsets)))
    return Words(n_texts, row, np.asarray(flat.indices).astype(np.int64), flat.dictionary)


def words_of(texts: pa.Array) -> Words:
    """Words as runs without ASCII white space; a null text has none."""
    texts = pc.fill_null(texts, "")
    found = encode(pc.ascii_split_whitespace(texts), len(texts))
    empty = pc.index(found.vocabulary, "").as_py()
    if empty >= 0:
        filled = found.code != empty
        found.row, found.code = found.row[filled], found.code[filled]
    return found


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def string_hashes(values: pa.Array) -> np.ndarray:
    """64-bit hashes that are the same in every task."""
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(v) for v in values.to_pylist()), np.uint64, len(values)
    )


def window_hashes(words: Words, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each position, and whether that window lies in one text."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    h = codes[:n].astype(np.uint64)
    for k in range(1, size):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + codes[k : n + k].astype(np.uint64))
    return h, words.row[:n] == words.row[size - 1 :]


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker.

    Functions that travel by value get new module globals in each task, so
    what is worth keeping between tasks hangs on the interpreter itself.
    """
    return vars(sys).setdefault("tripflow_worker_cache", {}).setdefault(name, {})


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[start : start + length]`` over all ranges."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    at = np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
    return values[at]


def encode_words(
    texts: pa.Array, encode_vocabulary: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts, one after the other, and their number per text.

    ``encode_vocabulary`` gives the ids of distinct stretches between single
    spaces, one after the other, and their number per stretch.
    """
    words = encode(pc.split_pattern(texts, " "), len(texts))
    values, lengths = encode_vocabulary(words.vocabulary)
    starts = np.cumsum(lengths) - lengths
    per_word = lengths[words.code]
    ids = take_ranges(values, starts[words.code], per_word)
    return ids, np.bincount(words.row, per_word, minlength=len(texts)).astype(np.int64)


def joined_ids(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids kept as 32-bit integers in bytes, as one array, and their number per piece."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    return np.frombuffer(b"".join(pieces), "<u4"), lengths
