"""Mining phrases whose words occur together more often than apart.

Only phrases found a number of times count, and a phrase cannot be frequent
unless its parts are. Toivonen's method uses this with few passes over the
texts: a sample proposes frequent words and pairs; a full pass counts these and
their negative border, the phrases that are not proposed while all their parts
are. Where one of the border turns out frequent, longer phrases that hold it were
not counted yet, and a further pass counts those, until nothing new is frequent.

Until then phrases go by 64-bit hashes, which are cheap to shuffle. Two phrases with
one hash can only make more of them look frequent. The last pass counts what looks
frequent by its text, in all documents, so the counts are exact.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import map_texts, mix, stored, string_hashes, words_of

MIN_COUNT = 10
TOP = 2000
#: Percentage of a phrase's occurrences from which on a longer phrase around it stands for it.
ABSORBED = 50
#: One document in so many is in the sample, where a phrase is proposed from this count on.
SAMPLE_OF, PROPOSED_COUNT = 8, 2
#: Frequent phrases are marked in so many bits, whatever their number. When two phrases share a bit,
#: one more may be counted; none is missed.
MARK_BITS, ROW_BITS = 1 << 26, 1 << 15
#: Bytes of text whose phrases a task holds at once.
HELD_BYTES = 2_000_000
BREAKS = r"[.,;:!?\n-\r]+"
#: Stands for a break between pieces; no word holds a full stop.
BREAK = "."


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of phrases made of two parts."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def mark(hashes: DataFrame) -> np.ndarray:
    """The ``hash`` column as a table of bits."""
    place = F.col("hash").bitwiseAND(MARK_BITS - 1)
    rows = hashes.groupBy(F.floor(place / ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(place % ROW_BITS).alias("bits"))
    marks = np.zeros(MARK_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():  # 8 MB at most
        marks[row.row * ROW_BITS // 8 :][: ROW_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return marks


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(MARK_BITS - 1)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class Occurrences:
    """All phrases of some texts: at each word the hashes of those that start there, and whether these exist."""

    def __init__(self, batch: pa.RecordBatch):
        texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch["text"], "")), BREAKS, f" {BREAK} ")
        words = words_of(texts)
        langs = pc.fill_null(batch["lang"], "und").dictionary_encode()
        self.langs, self.vocabulary = langs.dictionary, words.vocabulary
        own = np.asarray(pc.not_equal(words.vocabulary, BREAK), bool)[words.code]
        # a last word that belongs to no phrase stands behind every other one
        self.code = np.append(words.code, 0).astype(np.int32)
        self.lang = np.append(np.asarray(langs.indices, np.int32)[words.row], np.int32(0))
        follows = np.append(words.row[1:] == words.row[:-1], [False, False])[: len(own) + 1]
        word = np.append(own, False)
        pair = word & follows & np.roll(word, -1)
        self.exists = word, pair, pair & np.roll(pair, -1)
        single = mix(string_hashes(words.vocabulary)[words.code] ^ string_hashes(self.langs)[self.lang[:-1]])
        single = np.append(single, np.uint64(0))
        double = joined(single, np.roll(single, -1))
        self.hashes = single, double, joined(double, np.roll(single, -2))

    def within(self, size: int, marks: np.ndarray | None) -> np.ndarray:
        """Where a phrase one word longer than ``size`` starts both of whose parts of that size are marked."""
        if marks is None:
            return self.exists[size]
        parts = marked(marks, self.hashes[size - 1])
        return self.exists[size] & parts & np.roll(parts, -1)


#: What a pass counts: pairs of marked words and triples of marked pairs. Without marks all pairs, and no triples.
Pass = tuple[np.ndarray | None, np.ndarray | None]


def count_hashes(docs: DataFrame, passes: list[Pass], least: int) -> DataFrame:
    """Hashes of the phrases that the last pass counts and no earlier one did, found ``least`` times or more.

    The first pass also counts words. Returns ``size``, ``hash`` and ``n``.
    """
    held = docs.sparkSession.sparkContext.broadcast(passes)

    def count(batch: pa.RecordBatch) -> dict:
        passes, found = held.value, Occurrences(batch)
        counted = []
        for size in range(3):
            if size == 0:
                at = found.exists[0] if len(passes) == 1 else np.zeros(0, bool)
            elif size == 2 and passes[-1][1] is None:
                continue
            else:
                *earlier, at = (found.within(size, marks[size - 1]) for marks in passes)
                at = reduce(lambda now, before: now & ~before, earlier, at)
            hashes, n = np.unique(found.hashes[size][: len(at)][at], return_counts=True)
            counted.append((np.full(len(n), size + 1, np.int32), hashes.view(np.int64), n))
        sizes, hashes, n = map(np.concatenate, zip(*counted, strict=True))
        return {"size": sizes, "hash": hashes, "n": n}

    counts = map_texts(docs.select("text", "lang"), count, "size int, hash bigint, n bigint", most=HELD_BYTES)
    return counts.groupBy("size", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def count_texts(docs: DataFrame, passes: list[Pass], frequent: list[np.ndarray], least: int) -> DataFrame:
    """Exact counts of the phrases marked as ``frequent`` (words, pairs, triples), from ``least`` on.

    Triples of frequent pairs that no pass has counted are counted here too.
    Returns ``size``, ``lang``, ``phrase`` and ``n``; size 0 holds each language's number of words.
    """
    held = docs.sparkSession.sparkContext.broadcast((passes, frequent))

    def count(batch: pa.RecordBatch) -> dict:
        (passes, frequent), found = held.value, Occurrences(batch)
        chosen = [exists & marked(marks, hashes) for exists, marks, hashes in
                  zip(found.exists, frequent, found.hashes, strict=True)]
        uncounted = reduce(lambda now, marks: now & ~found.within(2, marks[1]), passes, found.within(2, frequent[1]))
        chosen[2] |= uncounted
        words = np.bincount(found.lang[found.exists[0]], minlength=len(found.langs))
        rows = [(np.zeros(len(words), np.int32), found.langs, pa.array([""] * len(words), pa.string()), words)]
        for size, at in enumerate(map(np.flatnonzero, chosen), 1):
            keys = found.lang[at].astype(np.int64)
            for k in range(size):  # numbers of the distinct beginnings, so that keys stay small
                keys = keys * len(found.vocabulary) + found.code[at + k]
                if k < size - 1:
                    keys = np.unique(keys, return_inverse=True)[1]
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            parts = [found.vocabulary.take(pa.array(found.code[at[first] + k])) for k in range(size)]
            text = pc.binary_join_element_wise(*parts, " ")
            rows.append((np.full(len(n), size, np.int32), found.langs.take(pa.array(found.lang[at[first]])), text, n))
        sizes, langs, texts, n = zip(*rows, strict=True)
        return {"size": np.concatenate(sizes), "lang": pa.concat_arrays(langs), "phrase": pa.concat_arrays(texts),
                "n": np.concatenate(n)}

    schema = "size int, lang string, phrase string, n bigint"
    counts = map_texts(docs.select("text", "lang"), count, schema, most=HELD_BYTES)
    counts = counts.groupBy("size", "lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("size") == 0) | (F.col("n") >= least))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """All phrases of one to three words found ``min_count`` times or more; see ``count_texts``."""
    def marks(found: list[DataFrame]) -> list[np.ndarray]:
        hashes = reduce(DataFrame.unionAll, found)
        return [mark(hashes.where(F.col("size") == size)) for size in (1, 2, 3)]

    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_OF)) == 0)
    words, pairs, _ = marks([stored(count_hashes(sample, [(None, None)], PROPOSED_COUNT), "proposed-phrases")])
    passes, found = [(words, pairs)], []
    while True:
        found.append(stored(count_hashes(docs, passes, min_count), "phrase-hashes"))
        frequent = marks(found)
        if not (frequent[0] & ~passes[-1][0]).any():  # all pairs of frequent words are counted
            return stored(count_texts(docs, passes, frequent, min_count), "phrases")
        passes.append((frequent[0], frequent[1]))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each language (``text, lang`` are read).

    A phrase scores by how often it occurs, ``a``, against its parts ``l`` and
    ``r`` at its weakest cut: ``a * a / (l * r)`` in millionths. One that occurs
    mostly inside a longer phrase is left out. Returns ``lang``, ``rank`` from 1, ``phrase``,
    ``a``, ``l``, ``r``, the language's number of words ``n`` and ``score``. Letters A to Z
    count as small ones, words end at spaces and tabs, phrases do not reach
    across punctuation or lines. Null texts have no words, a null language is
    ``und``, repeated rows count each, an empty table gives no rows.
    """
    counts = frequent_phrases(docs, min_count)
    phrases = counts.where("size > 1")
    cuts = phrases.select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"),
    ).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({
        "left": F.array_join(F.slice("words", 1, F.col("k")), " "),
        "right": F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " "),
    }).drop("words")
    parts = counts.where("size IN (1, 2)")
    for side, name in (("left", "l"), ("right", "r")):
        part = parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(part, ["lang", side])

    def exact(name: str) -> F.Column:
        return F.col(name).cast("decimal(16,0)")

    cuts = cuts.withColumns({"above": F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")),
                             "below": exact("l") * exact("r")})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "size", "a").agg(weakest)
    longer = phrases.where("size = 3").select("lang", F.split("phrase", " ").alias("w"), F.col("n").alias("longer"))
    inner = F.explode(F.array(*(F.array_join(F.slice("w", k, 2), " ") for k in (1, 2)))).alias("phrase")
    longer = longer.select("lang", inner, "longer").groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED * F.col("a")) | (F.col("size") == 3))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
