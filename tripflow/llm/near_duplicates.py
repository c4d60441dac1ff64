"""Near copies among documents, by weighted MinHash over five-word shingles.

A text is the multiset of its five-word shingles. BagMinHash gives signatures
whose entries agree between two texts with a probability equal to their
weighted Jaccard similarity. Every shingle carries independent Poisson
processes over dyadic ranges of its weight, so the points below a weight are
the same in every text; the earliest point of each signature entry wins.
Texts that agree in a band of the signature are compared by their multisets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import map_texts, mix, stored, string_hashes, window_hashes, words_of
from tripflow.llm.components import components

SHINGLE = 5
#: A pair at the similarity limit of 0.8 misses all 25 bands of 5 entries once in 20,000 times.
BANDS, ROWS = 25, 5
ENTRIES = BANDS * ROWS
#: Documents compared with each other in one go; larger buckets are split into pairs of blocks.
BLOCK = 400
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BITS = np.uint64(52)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 52-bit hash and number of the distinct shingles of each text, in this order.

    Texts of one to four words are a single shingle.
    """
    words = words_of(texts)
    hashes = string_hashes(words.vocabulary)[words.code]
    windows, inside = window_hashes(words, hashes, SHINGLE)
    row, h = words.row[: len(windows)][inside], windows[inside]
    counts = words.total()
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    ends = np.cumsum(counts)
    whole = [xxhash.xxh3_64_intdigest(hashes[ends[k] - counts[k] : ends[k]].tobytes()) for k in short]
    row, h = np.r_[row, short], np.r_[h, np.array(whole, np.uint64)]
    keys = np.sort((row.astype(np.uint64) << SHINGLE_BITS) | (h >> np.uint64(12)))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    weight = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    return (keys >> SHINGLE_BITS).astype(np.int64), keys & np.uint64((1 << 52) - 1), weight


def bag_minhash(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_rows: int) -> np.ndarray:
    """Signatures, one line of 125 entries per row; all zero for a row without shingles."""
    total = np.bincount(row, weight, minlength=n_rows)
    best = np.full(n_rows * ENTRIES, np.inf)
    winner = np.zeros(n_rows * ENTRIES, np.uint64)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(row)), levels)
    level = np.arange(len(at)) - np.repeat(np.cumsum(levels) - levels, levels)
    width = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    below = np.where(level > 0, width, 0.0)
    seed = mix(shingle[at] * GOLDEN + level.astype(np.uint64))
    row, weight = row[at], weight[at]
    # by this time all entries of a text have had a point, but for one text in fifty
    until = (np.log(ENTRIES) + 4) * ENTRIES / np.maximum(total, 1)
    open_rows = total > 0
    while open_rows.any():
        now = np.flatnonzero(open_rows[row])
        time, draw = np.zeros(len(now)), seed[now]
        while len(now):
            draw = draw + GOLDEN
            point = mix(draw)
            uniform = ((point >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53
            time = time - np.log(uniform) / width[now]
            early = time <= until[row[now]]
            now, time, draw, point = now[early], time[early], draw[early], point[early]
            spot = mix(point ^ GOLDEN)
            height = below[now] + (spot & np.uint64(0xFFFFFFFF)).astype(np.float64) * 2.0**-32 * width[now]
            counts = height < weight[now]
            entry = ((spot >> np.uint64(32)) * np.uint64(ENTRIES) >> np.uint64(32)).astype(np.int64)
            cell = (row[now] * ENTRIES + entry)[counts]
            when, who = time[counts], point[counts]
            np.minimum.at(best, cell, when)
            won = best[cell] == when
            winner[cell[won]] = who[won]
        open_rows &= np.isinf(best.reshape(n_rows, ENTRIES)).any(axis=1)
        until = until * 2
    return winner.reshape(n_rows, ENTRIES)


def _sign(batch: pa.RecordBatch) -> dict:
    texts = pc.fill_null(batch["text"], "")
    n = len(texts)
    row, shingle, weight = _shingles(texts)
    entries = bag_minhash(row, shingle, weight, n).reshape(n, BANDS, ROWS)
    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
    for k in range(ROWS):
        band = mix(band * GOLDEN + entries[:, :, k])
    bands = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), band.ravel().view(np.int64))
    marks = np.repeat((shingle >> np.uint64(20)).astype("<u4"), weight)
    ends = 4 * np.cumsum(np.bincount(row, weight, minlength=n).astype(np.int64))
    flat = marks.tobytes()
    filled = ends > np.r_[0, ends[:-1]]
    return {
        "doc_id": batch["doc_id"],
        "digest": [xxhash.xxh3_128_digest(t) if k else None for t, k in zip(texts.cast(pa.binary()).to_pylist(), filled, strict=True)],
        "bands": bands,
        "shingles": [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)],
    }


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: digest of the text (null without words), band hashes, sorted 32-bit shingle marks."""
    return map_texts(
        docs.select("doc_id", "text").where("doc_id IS NOT NULL"),
        _sign,
        "doc_id bigint, digest binary, bands array<bigint>, shingles binary",
    )


def linked(ids: list[int], bags: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that connect whatever the pairs of similarity 0.8 or more connect.

    Each text compared meets all others. Once the texts not yet compared all
    hang together, no pair among them can add a connection.
    """
    n = len(ids)
    sizes = np.array([len(b) for b in bags])
    marks = [np.unique(b, return_counts=True) for b in bags]
    values = np.concatenate([m[0] for m in marks])
    counts = np.concatenate([m[1] for m in marks])
    owner = np.repeat(np.arange(n), [len(m[0]) for m in marks])
    group = np.arange(n)
    waiting = np.ones(n, bool)
    links = []
    while True:
        groups, members = np.unique(group[waiting], return_counts=True)
        if len(groups) < 2:
            return links
        one = int(np.flatnonzero(waiting & (group == groups[members.argmin()]))[0])
        waiting[one] = False
        own, own_counts = marks[one]
        at = np.minimum(np.searchsorted(own, values), len(own) - 1)
        both = np.bincount(owner, np.where(own[at] == values, np.minimum(own_counts[at], counts), 0), minlength=n)
        near = 5 * both >= 4 * (sizes + sizes[one] - both)
        for other in np.flatnonzero(near & (group != group[one])).tolist():
            if group[other] != group[one]:
                links.append((ids[one], ids[other]))
                group[group == group[other]] = group[one]


def _link_buckets(batches):
    """Links of each bucket; its rows come one after the other."""
    held: list[tuple] = []

    def found():
        pairs = linked([r[1] for r in held], [np.frombuffer(r[2], "<u4") for r in held]) if len(held) > 1 else []
        return pairs

    out: list[tuple[int, int]] = []
    for batch in batches:
        for row in zip(batch["bucket"].to_pylist(), batch["doc_id"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
            if held and held[0][0] != row[0]:
                out += found()
                held = []
            held.append(row)
        if len(out) > 10_000:
            yield pa.RecordBatch.from_pydict({"a": [a for a, _ in out], "b": [b for _, b in out]})
            out = []
    out += found()
    yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id`` and ``group_id``, the smallest doc_id in the group.

    Documents are in one group if a chain of pairs with a weighted Jaccard
    similarity of at least 0.8 over five-word shingles joins them. Identical
    texts are compared once, however many there are. Null and wordless texts
    are groups of their own; rows without doc_id are left out; rows that repeat
    a doc_id come once. An empty table gives an empty result.
    """
    signed = stored(signatures(docs), "signatures")
    texts = (
        signed.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    )
    texts = stored(texts, "distinct-texts")
    banded = texts.select("first_id", F.explode("bands").alias("band"))
    buckets = (
        banded.groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("first_id")).alias("members"),
            F.bit_xor(F.xxhash64("first_id", F.lit(1))).alias("members_too"),
        )
        .where("n > 1")
        .groupBy("n", "members", "members_too")  # the same texts often share several bands
        .agg(F.min("band").alias("band"))
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("first_id", F.lit(2)), blocks).cast("int")
    met = (
        banded.join(buckets.select("band", "n"), "band")
        .select("band", "first_id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(
            F.concat_ws("/", "band", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
            F.col("first_id").alias("doc_id"),
        )
    )
    bags = signed.where("digest IS NOT NULL").select("doc_id", "shingles").dropDuplicates(["doc_id"])
    links = (
        met.join(bags, "doc_id")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("bucket", "doc_id", "shingles")
        .mapInArrow(_link_buckets, "a bigint, b bigint")
    )
    found = components(links)
    named = texts.join(found, texts["first_id"] == found["node"], "left").select(
        "digest", F.coalesce("component", "first_id").alias("group_id")
    )
    return (
        signed.select("doc_id", "digest")
        .join(named, "digest", "left")
        .groupBy("doc_id")
        .agg(F.least(F.min("group_id"), F.col("doc_id")).alias("group_id"))
    )
