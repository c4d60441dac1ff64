"""Exact SentencePiece encoding and decoding for merge-type models.

A sequence of pieces is the encoding of a text exactly if merging the
characters of each two neighbours again gives the same two pieces. So a word is
encoded left to right by its longest matching piece, found by an Aho-Corasick
automaton; a piece that does not go with its neighbour is shortened, and when
nothing fits, the piece before it is taken back. A bit per position marks the
places from which no encoding continues.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import encode_words, joined_ids, slices, worker_cache

SPACE = "▁"
CACHED = 400_000


class PieceEncoder:
    """Encoder and decoder of one SentencePiece BPE model with byte fallback.

    Holds for models that keep white space as it is, put one space before the
    text and have no piece reaching from a word into the next space.
    """

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: list[float] = []
        self.bytes: dict[int, int] = {}
        self.spelt: list[bytes] = []
        self.matches = ahocorasick.Automaton()
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            self.scores.append(model.get_score(k))
            if model.is_byte(k):
                self.bytes[int(piece[3:5], 16)] = k
                self.spelt.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(k):
                self.spelt.append(b"")
            elif model.is_unknown(k):
                self.spelt.append(" ⁇ ".encode())
            else:
                self.spelt.append(piece.replace(SPACE, " ").encode())
                if not model.is_unused(k):
                    self.ids[piece] = k
                    self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.letters = {piece for piece in self.ids if len(piece) == 1}
        self.longest = max(map(len, self.ids), default=1)
        self.words: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces by merging the best-scored neighbours first, the leftmost of equals."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple] = []

        def offer(left: int, right: int):
            if left >= 0 and right < len(parts):
                joined = parts[left] + parts[right]
                if joined in self.ids:
                    heapq.heappush(heap, (-self.scores[self.ids[joined]], left, right, joined))

        for k in range(len(parts) - 1):
            offer(k, k + 1)
        while heap:
            _, left, right, joined = heapq.heappop(heap)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters gives them again; ``left`` is empty at the start."""
        fits = self.fits.get((left, right))
        if fits is None:
            if len(self.fits) >= CACHED:
                self.fits.clear()
            fits = self.fits[left, right] = self.merge(left + right) == ([left, right] if left else [right])
        return fits

    def pieces(self, text: str) -> list[str]:
        """Encoding of a text whose characters are all pieces."""
        fits = self.fits
        longest = [piece for _, piece in self.matches.iter_long(text)]
        last = ""
        for good, piece in enumerate(longest):
            if not (fits.get((last, piece)) or self.compatible(last, piece)):
                break
            last = piece
        else:
            return longest
        found, failed, end = ["", *longest[:good]], bytearray(len(text) // 8 + 1), len(text)
        at = sum(map(len, found))
        while at < end:
            last = found[-1]
            while piece and (
                failed[at + len(piece) >> 3] >> (at + len(piece) & 7) & 1
                or piece not in self.ids
                or not (fits.get((last, piece)) or self.compatible(last, piece))
            ):
                piece = piece[:-1]
            if piece:
                found.append(piece)
                at += len(piece)
                if at < end:
                    piece = next(self.matches.iter_long(text[at : at + self.longest]))[1]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
        return found[1:]

    def encode_word(self, word: str) -> bytes:
        """Ids of a stretch in which spaces stand at the start only, as 32-bit integers."""
        if self.letters.issuperset(word) and SPACE * 2 not in word:
            return self._keep(word, [self.ids[p] for p in self.pieces(word)] if word else [])
        found: list[int] = []
        known = 0
        for k, letter in enumerate(word + "\0"):
            if k < len(word) and letter in self.ids:
                continue
            if k > known:
                part = word[known:k]
                # runs of spaces have pieces of equal score, for which only merging tells the order
                found += [self.ids[p] for p in (self.merge(part) if SPACE * 2 in part else self.pieces(part))]
            if k < len(word):
                found += [self.bytes[b] for b in letter.encode()]
            known = k + 1
        return self._keep(word, found)

    def _keep(self, word: str, found: list[int]) -> bytes:
        if len(self.words) >= CACHED:
            self.words.clear()
        ids = self.words[word] = array("I", found).tobytes()
        return ids

    def encode_vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return joined_ids([self.words.get(w) or self.encode_word(w) for w in words.to_pylist()])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts without begin and end, one after the other, and their number per text."""
        marked = pc.replace_substring(texts, " ", SPACE)
        marked = pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise(SPACE, marked, ""))
        # a space cuts before each run of spaces that follows a letter, and after a line end
        cut = pc.replace_substring_regex(marked, f"([^{SPACE}]){SPACE}", rf"\1 {SPACE}")
        return encode_words(pc.replace_substring(cut, "\n", "\n "), self.encode_vocabulary)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; the space put before it is taken off, bytes that spell nothing are replaced."""
        text = b"".join([self.spelt[k] for k in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per worker."""
    held = worker_cache(f"pieces {path}")
    if not held:
        held["encoder"] = PieceEncoder(path)
    return held["encoder"]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit integers) and ``decoded`` text of every document.

    The ids include the model's begin and end ids. A null text counts as empty
    and has these two alone. ``model`` is a file that every worker can read.
    """

    def run(batches):
        encoder = piece_encoder(model)
        for batch in slices(batches):
            flat, counts = encoder.encode(pc.fill_null(batch["text"], ""))
            ids, decoded, at = [], [], 0
            for n in counts.tolist():
                own = flat[at : at + n]
                at += n
                ids.append(np.r_[encoder.begin, own, encoder.end].astype("<u4").tobytes())
                decoded.append(encoder.decode(own))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.string()),
            })

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary, decoded string")
