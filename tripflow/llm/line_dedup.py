"""Removing lines that many documents share, with an index that can be undone.

The index keeps an exact ledger of which document refers to which line. Adding
documents appends references, removing documents appends their withdrawal, so
the counts always follow and a line comes back once its copies are gone. Small
cuckoo filters, one per shard of the line keys, hold the lines that are over
the limit: they take insertions and deletions, and spare documents without such
a line the look-up in the exact table.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import slices, stored
from tripflow.session import folder_names, path_exists

MIN_CHARS = 20
MIN_DOCS = 3
SHARDS = 64
#: Filters up to this size travel to every task; beyond it all lines meet the exact table.
FILTER_BYTES = 64_000_000
SLOTS = 4


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit fingerprints in buckets of four.

    ``contains`` never misses a key that was added; it errs for about one in
    8,000 others. A key may be removed only if it was added.
    """

    def __init__(self, n_keys: int = 0, table: bytes | None = None):
        buckets = 1 << max(3, int(np.ceil(np.log2(max(1, n_keys) / (SLOTS * 0.8)))))
        cells = np.zeros(buckets * SLOTS, np.uint16) if table is None else np.frombuffer(table, np.uint16).copy()
        self.table = cells.reshape(-1, SLOTS)
        self.mask = len(self.table) - 1

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        mark = (keys >> np.uint64(48)).astype(np.int64) | 1
        first = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64) & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self.mask)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add the keys; False if the table is too full to take them all."""
        for mark, bucket, other in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for kick in range(500):
                free = np.flatnonzero(self.table[bucket] == 0)
                if not len(free) and kick == 0:
                    bucket = other
                    free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = kick % SLOTS
                mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                bucket ^= mark * 0x5BD1E995 & self.mask
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for bucket in (first, second):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def _key_lines(batches):
    for batch in slices(batches):
        texts = pc.fill_null(batch["text"], "")
        lists = pc.split_pattern(texts, "\n")
        offsets = np.asarray(lists.offsets)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lists.flatten()))
        at = np.flatnonzero(np.asarray(pc.greater_equal(pc.utf8_length(keys), MIN_CHARS)))
        row = np.searchsorted(offsets, at, side="right") - 1
        digests = b"".join(xxhash.xxh3_128_digest(k) for k in keys.take(pa.array(at)).to_pylist())
        halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"].take(pa.array(row)),
            "text_hash": batch["text_hash"].take(pa.array(row)),
            "position": pa.array(at - offsets[row], pa.int32()),
            "hi": halves[:, 0],
            "lo": halves[:, 1],
        })


def line_keys(docs: DataFrame) -> DataFrame:
    """A 128-bit key for each line of at least 20 code points, white space and ASCII case aside."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _key_lines, "doc_id bigint, text_hash bigint, position int, hi bigint, lo bigint"
    )


def _refilter(key, keys: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """The filter of one shard after its changes, built anew when it is missing or full."""
    lo = keys["lo"].to_numpy()
    state = keys["change"].to_numpy()
    current = None
    if len(old):
        current = CuckooFilter(table=old["cells"].iloc[0])
        current.remove(lo[state < 0])
        if not current.add(lo[state > 0]):
            current = None
    size = int((state >= 0).sum())
    while current is None:
        current = CuckooFilter(size)
        if not current.add(lo[state >= 0]):
            current, size = None, 2 * size
    return pd.DataFrame({"shard": [key[0]], "cells": [current.table.tobytes()]})


class LineIndex:
    """Which documents hold which lines, kept in a folder of the shared store.

    A folder that holds an index already is gone on with; ``min_docs`` and
    ``shards`` must be the ones it was made with. Each change is a numbered step,
    which counts once its filters are written, so a change that broke off leaves no trace.
    ``add`` and ``remove`` take documents (``doc_id, text``); ``clean`` drops
    the lines that at least ``min_docs`` indexed documents share, except in the
    largest doc_id holding them. A document is counted once for a line however
    often it repeats it; rows without doc_id are not indexed and keep all lines.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int = MIN_DOCS, shards: int = SHARDS):
        self.spark, self.path, self.min_docs, self.shards = spark, path, min_docs, shards
        self.repeated = spark.createDataFrame([], "hi bigint, lo bigint, keeper bigint")
        self.filters = spark.createDataFrame([], "shard int, cells binary")
        begun = sorted(name for name in folder_names(spark, path) if name.startswith("step-"))
        done = [f"{path}/{name}" for name in begun if path_exists(spark, f"{path}/{name}/filters/_SUCCESS")]
        self.steps = int(begun[-1].removeprefix("step-")) if begun else 0
        self.ledger = [f"{step}/references" for step in done]
        if done:
            self.repeated = spark.read.parquet(f"{done[-1]}/repeated")
            self.filters = spark.read.parquet(f"{done[-1]}/filters")

    def _write(self, df: DataFrame, name: str) -> str:
        path = f"{self.path}/step-{self.steps:09d}/{name}"
        df.write.parquet(path)
        return path

    def _change(self, lines: DataFrame, change: int) -> None:
        self.steps += 1
        held = lines.where("doc_id IS NOT NULL").select("hi", "lo", "doc_id").distinct()
        ledger = [*self.ledger, self._write(held.withColumn("change", F.lit(change)), "references")]
        references = self.spark.read.parquet(*ledger)
        if len(ledger) > 1:
            touched = self.spark.read.parquet(ledger[-1]).select("hi", "lo").distinct()
            references = (
                references.join(touched, ["hi", "lo"], "left_semi")
                .groupBy("hi", "lo", "doc_id")
                .agg(F.sum("change").alias("change"))
                .where("change > 0")
            )
        over = (
            references.groupBy("hi", "lo")
            .agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("n_docs") >= self.min_docs)
            .select("hi", "lo", "keeper")
        )
        if len(ledger) > 1:
            over = over.unionByName(self.repeated.join(touched, ["hi", "lo"], "left_anti"))
        over = self.spark.read.parquet(self._write(over, "repeated"))
        before = self.repeated.select("hi", "lo", F.lit(1).alias("old"))
        after = over.select("hi", "lo", F.lit(1).alias("new"))
        changes = before.join(after, ["hi", "lo"], "full").select(
            F.pmod("hi", F.lit(self.shards)).cast("int").alias("shard"),
            "lo",
            (F.coalesce("new", F.lit(0)) - F.coalesce("old", F.lit(0))).alias("change"),
        )
        filters = changes.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        filters = filters.applyInPandas(_refilter, "shard int, cells binary")
        self.filters = self.spark.read.parquet(self._write(filters, "filters"))
        self.ledger, self.repeated = ledger, over

    def add(self, docs: DataFrame) -> None:
        self._change(line_keys(docs), 1)

    def remove(self, docs: DataFrame) -> None:
        """Withdraw documents that were added before."""
        self._change(line_keys(docs), -1)

    def _possible(self, lines: DataFrame) -> DataFrame:
        """The lines that the filters let through; all of them if the filters are too large to send."""
        size = self.filters.agg(F.coalesce(F.sum(F.length("cells")), F.lit(0))).first()[0]
        if size > FILTER_BYTES:
            return lines
        cells = self.spark.sparkContext.broadcast({r.shard: bytes(r.cells) for r in self.filters.collect()})
        shards = self.shards

        def probe(batches):
            filters = {k: CuckooFilter(table=v) for k, v in cells.value.items()}
            for batch in batches:
                lo, shard = np.asarray(batch["lo"]), np.asarray(batch["hi"]) % shards
                hit = np.zeros(len(lo), bool)
                for k in np.unique(shard):
                    if k in filters:
                        own = np.flatnonzero(shard == k)
                        hit[own] = filters[k].contains(lo[own])
                yield batch.filter(pa.array(hit))

        return lines.mapInArrow(probe, lines.schema)

    def clean(
        self, docs: DataFrame, lines: DataFrame | None = None, counts: tuple[str, str] = ("n_lines", "n_dropped")
    ) -> DataFrame:
        """``docs`` with shared lines taken out of ``text``, plus the numbers of its lines and of those dropped.

        ``counts`` names these two; they replace columns of ``docs`` with such names, all others stay. A null or empty text is one empty line.
        ``lines`` may pass the result of ``line_keys(docs)`` if it is at hand.
        """
        lines = line_keys(docs) if lines is None else lines
        dropped = (
            self._possible(lines)
            .join(self.repeated, ["hi", "lo"])
            .where("doc_id IS NOT NULL AND doc_id < keeper")
            .groupBy(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text"))
            .agg(F.collect_set("position").alias("__lines"))
        )
        own = F.split(F.coalesce("text", F.lit("")), "\n", -1)
        kept = F.array_join(
            F.filter(own, lambda _, i: ~F.array_contains("__lines", i)), "\n"
        )
        found = (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__text"))
        return docs.join(dropped, found, "left").select(
            *(F.when(F.col("__lines").isNull(), F.col("text")).otherwise(kept).alias("text")
              if c == "text" else docs[c] for c in docs.columns if c not in counts),
            F.size(own).alias(counts[0]),
            F.coalesce(F.size("__lines"), F.lit(0)).alias(counts[1]),
        )


def drop_shared_lines(docs: DataFrame, path: str, counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """Index the documents in a new folder below ``path`` and clean them all; ``counts`` as in ``LineIndex.clean``."""
    index = LineIndex(docs.sparkSession, f"{path}/lines-{uuid.uuid4().hex}")
    lines = stored(line_keys(docs), "line-keys")
    index._change(lines, 1)
    return index.clean(docs, lines, counts)
