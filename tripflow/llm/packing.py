"""Packing documents into training windows of a fixed number of tokens.

Each task packs its own documents, some thousands at a time, so nothing is
shuffled. A group is laid out by Karmarkar-Karp differencing over many windows
at once: partial partitions are merged by pairing the fullest windows of one
with the emptiest of the other, which leaves nearly equal windows. Tokens
beyond a window's capacity are cut off its last document; they fill the gaps of
other windows, and what is still over opens further windows.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import encode_words, joined_ids, slices, take_ranges, worker_cache

CAPACITY = 4096
#: Full windows laid out together.
GROUP_WINDOWS = 256
END_ID = 2
#: Distinct words whose ids a worker remembers.
CACHED_WORDS = 400_000
#: Latin letters with closing punctuation: two parts for the tokenizer, whose letters have one lower-case form.
CLOSING = ".,;:!?"
LETTERS = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªµº")
PLAIN = f"^[{LETTERS}]+[{CLOSING}]*$"


def differencing(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Share the items among the windows so that the sums are nearly equal."""
    order = np.argsort(-sizes, kind="stable")
    heap = []
    for k, start in enumerate(range(0, len(order), windows)):
        items = order[start : start + windows]
        sums = np.zeros(windows, np.int64)
        sums[: len(items)] = sizes[items]
        members = np.full((windows, 1), -1)
        members[: len(items), 0] = items
        heapq.heappush(heap, (int(sums.min() - sums.max()), k, sums, members))
    k = len(heap)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        full, empty = np.argsort(-sums, kind="stable"), np.argsort(others, kind="stable")
        sums = sums[full] + others[empty]
        members = np.hstack([members[full], more[empty]])
        heapq.heappush(heap, (int(sums.min() - sums.max()), k, sums, members))
        k += 1
    return [[i for i in row if i >= 0] for row in heap[0][3].tolist()]


def _fill(pieces: list, room: int) -> tuple[list, list]:
    """Pieces (item, start, length) that fit the room, the last one cut, and what is over."""
    for k, (item, start, length) in enumerate(pieces):
        if length >= room:
            rest = [(item, start + room, length - room)] if length > room else []
            return [*pieces[:k], (item, start, room)] if room else pieces[:k], rest + pieces[k + 1 :]
        room -= length
    return pieces, []


def lay_out(pieces: list, capacity: int = CAPACITY, last: bool = False) -> tuple[list, list]:
    """Windows for pieces (item, start, length), and pieces left for the next call.

    Every window is full. With ``last`` nothing is left: the remainder goes to
    windows whose lengths are powers of two, which need no padding either.
    """
    done, short = [], []
    for item, start, length in pieces:
        cut = length - length % capacity
        done += [[(item, at, capacity)] for at in range(start, start + cut, capacity)]
        if length > cut:
            short.append((item, start + cut, length - cut))
    total = sum(p[2] for p in short)
    over, gaps = [], []
    if total >= capacity:
        for members in differencing(np.array([p[2] for p in short]), total // capacity):
            own, rest = _fill([short[i] for i in members], capacity)
            over += rest
            room = capacity - sum(p[2] for p in own)
            (gaps if room else done).append((own, room) if room else own)
        for own, room in gaps:
            more, over = _fill(over, room)
            done.append(own + more)
    else:
        over = short
    if last:
        left = sum(p[2] for p in over)
        for bit in reversed(range(left.bit_length())):
            if left >> bit & 1:
                own, over = _fill(over, 1 << bit)
                done.append(own)
    return done, over


def _byte_letters() -> list[str]:
    """The printable character by which a byte-level vocabulary writes each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def vocabulary_encoder(path: str):
    """A function from words to the ids that the tokenizer of ``path`` gives them."""
    from tokenizers import Tokenizer

    held = worker_cache(f"tokenizer {path}")
    if not held:
        held.update(tokenizer=Tokenizer.from_file(path), parts={}, letters=_byte_letters())
    tokenizer, known, letters = held["tokenizer"], held["parts"], held["letters"]
    model = tokenizer.model

    def encode_part(part: str) -> bytes:
        """Ids of letters or of punctuation alone, straight from the merges."""
        if len(known) >= CACHED_WORDS:
            known.clear()
        spelt = part if part.isascii() else "".join([letters[b] for b in part.encode()])
        ids = known[part] = array("I", [t.id for t in model.tokenize(spelt)]).tobytes()
        return ids

    def encode_vocabulary(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(words, PLAIN)
        stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, CLOSING)), "").dictionary_encode()
        tails = pc.if_else(plain, pc.utf8_ltrim(words, LETTERS), words).dictionary_encode()
        parts = [known.get(p) or encode_part(p) if p else b"" for p in stems.dictionary.to_pylist()]
        n = len(parts)
        for tail in tails.dictionary.to_pylist():
            if tail and not tail.strip(CLOSING):
                parts.append(known.get(tail) or encode_part(tail))
            else:  # any other word goes through the whole tokenizer
                parts.append(array("I", tokenizer.encode(tail, add_special_tokens=False).ids).tobytes() if tail else b"")
        values, lengths = joined_ids(parts)
        order = np.stack([np.asarray(stems.indices), np.asarray(tails.indices) + n], axis=1).ravel()
        own = lengths[order]
        return take_ranges(values, (np.cumsum(lengths) - lengths)[order], own), own.reshape(-1, 2).sum(axis=1)

    return encode_vocabulary


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY
) -> DataFrame:
    """Pack all ``docs`` (``doc_id, text``) into windows of ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` and
    ``length`` in tokens, ``doc_tokens`` with the end id, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers.
    Null and empty texts consist of the end id alone; repeated rows are packed
    each for itself; an empty table gives no pieces. ``tokenizer`` is a file
    that every worker can read. Its tokens must not reach across spaces.
    """

    fields = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def run(batches):
        from pyspark import TaskContext

        encode_vocabulary = vocabulary_encoder(tokenizer)
        types = [pa.int64()] * 6 + [pa.binary()]
        task = TaskContext.get().partitionId()
        names, ids, pieces, waiting, made = [], [], [], 0, 0

        def flush(last: bool):
            nonlocal names, ids, pieces, waiting, made
            windows, over = lay_out(pieces, capacity, last)
            rows = []
            for w, own in enumerate(windows, made):
                offset = 0
                for item, start, length in own:
                    cut = ids[item][start : start + length].tobytes()
                    rows.append((names[item], start, length, len(ids[item]), (task << 33) + w, offset, cut))
                    offset += length
            for at in range(0, len(rows), 20_000):
                columns = zip(*rows[at : at + 20_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], fields)
            made += len(windows)
            still = sorted({p[0] for p in over})
            place = {k: at for at, k in enumerate(still)}
            pieces = [(place[i], s, n) for i, s, n in over]
            names, ids = [names[k] for k in still], [ids[k] for k in still]
            waiting = sum(p[2] for p in pieces)

        for batch in slices(batches):
            texts = pc.replace_substring(pc.fill_null(batch["text"], ""), "\n", " ")
            flat, counts = encode_words(texts, encode_vocabulary)
            ends = np.cumsum(counts)
            for name, end, count in zip(batch["doc_id"].to_pylist(), ends.tolist(), counts.tolist(), strict=True):
                own = np.append(flat[end - count : end], end_id).astype("<u4")
                pieces.append((len(ids), 0, len(own)))
                names.append(name)
                ids.append(own)
                waiting += len(own)
                if waiting >= GROUP_WINDOWS * capacity:
                    yield from flush(False)
        yield from flush(True)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
        "offset bigint, ids binary",
    )
