"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of the letters of its words, four letters long. The
models lie side by side in sorted arrays of hashed letter groups, one column
per language, so a single binary search finds a letter's probability in all of
them. A text gets the language in which its letters have the lowest
cross-entropy; a text unlike the training texts of that language is marked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import shared, slices, worker_cache, words_of

ORDER = 4
SYMBOL_BITS = 16
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """For each code point its 16-bit symbol, 0 if it is no letter."""
    held = worker_cache("letters")
    if not held:
        points = np.arange(0x110000)
        held["symbols"] = np.where([chr(p).isalpha() for p in range(0x110000)], points % 65521 + 1, 0).astype(np.uint64)
    return held["symbols"]


def letter_groups(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each letter and each word end: the word's place, and the letter with up to three before it.

    Anything but letters ends a word; groups do not reach over a word's start.
    """
    spelt = "\n".join(["", *pc.utf8_lower(vocabulary).to_pylist(), ""])
    symbol = _letters()[np.frombuffer(spelt.encode("utf-32-le", "surrogatepass"), "<u4")]
    lines = np.frombuffer(spelt.encode("utf-32-le", "surrogatepass"), "<u4") == 10
    at = np.flatnonzero((symbol > 0) | np.r_[False, symbol[:-1] > 0])
    group, before = symbol[at], np.ones(len(at), bool)
    for k in range(1, ORDER):
        past = np.where(before, symbol[np.maximum(at - k, 0)], 0)
        before = past > 0
        group = group | past << np.uint64(SYMBOL_BITS * k)
    return np.cumsum(lines)[at - 1] - 1, group


def _count(batches):
    """Letter groups per language of this task's texts."""
    held: dict[str, list] = {}

    def merge(parts):
        keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return [(keys, np.bincount(place, np.concatenate([c for _, c in parts])))]

    for batch in slices(batches):
        words = words_of(batch["text"])
        word, group = letter_groups(words.vocabulary)
        keys, place = np.unique(group, return_inverse=True)
        langs = batch["lang"].dictionary_encode()
        own = np.asarray(langs.indices)[words.row]
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            times = np.bincount(words.code[own == k], minlength=len(words.vocabulary))
            counts = np.bincount(place, times[word], minlength=len(keys))
            parts = held.setdefault(lang, [])
            parts.append((keys[counts > 0], counts[counts > 0]))
            if len(parts) > 8:
                held[lang] = merge(parts)
    for lang, parts in held.items():
        keys, counts = merge(parts)[0]
        yield pa.RecordBatch.from_pydict(
            {"lang": [lang] * len(keys), "letters": keys.view(np.int64), "n": counts.astype(np.int64)}
        )


class KneserNey:
    """Models of several languages over the same sorted letter groups."""

    def __init__(self, langs: list[str], lang: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        self.langs = langs
        groups, place = np.unique(keys, return_inverse=True)
        table = np.zeros((len(groups), len(langs)))
        table[place, lang] = counts
        raw, tables = table, [(groups, table)]
        for order in range(ORDER - 1, 0, -1):
            longer, seen = tables[0]
            shorter, place = np.unique(longer & self._mask(order), return_inverse=True)
            kinds, total = np.zeros((len(shorter), len(langs))), np.zeros((len(shorter), len(langs)))
            np.add.at(kinds, place, seen > 0)
            np.add.at(total, place, raw)
            # nothing stands before a word's start, so such groups keep their plain counts
            opening = (shorter >> np.uint64(SYMBOL_BITS * (order - 1))) == 0 if order > 1 else np.zeros(len(shorter), bool)
            raw = total
            tables.insert(0, (shorter, np.where(opening[:, None], total, kinds)))
        self.groups, self.chances, self.contexts, self.weights = [], [], [], []
        for order, (own, table) in enumerate(tables, 1):
            context, place = np.unique(own >> np.uint64(SYMBOL_BITS), return_inverse=True)
            total, kinds = np.zeros((len(context), len(langs))), np.zeros((len(context), len(langs)))
            np.add.at(total, place, table)
            np.add.at(kinds, place, table > 0)
            once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            lower = self._chance(own, order - 1)
            main = np.maximum(table - discount, 0) / np.maximum(total, 1)[place]
            self.groups.append(own)
            self.chances.append(main + weight[place] * lower)
            self.contexts.append(context)
            self.weights.append(weight)
        entropy = -np.log(self.chances[-1])
        n = np.maximum(tables[-1][1].sum(axis=0), 1)
        self.usual = (tables[-1][1] * entropy).sum(axis=0) / n
        self.spread = np.sqrt((tables[-1][1] * (entropy - self.usual) ** 2).sum(axis=0) / n)

    @staticmethod
    def _mask(order: int) -> np.uint64:
        return np.uint64((1 << SYMBOL_BITS * order) - 1)

    def _chance(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Probability of each group's last letter after the ones before it, per language."""
        if order == 0:
            return np.full((len(keys), len(self.langs)), 1 / 65536)
        own = keys & self._mask(order)
        groups = self.groups[order - 1]
        at = np.minimum(np.searchsorted(groups, own), len(groups) - 1)
        chance = self.chances[order - 1][at]
        new = np.flatnonzero(groups[at] != own)
        if len(new):
            contexts, context = self.contexts[order - 1], own[new] >> np.uint64(SYMBOL_BITS)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where((contexts[at] == context)[:, None], self.weights[order - 1][at], 1.0)
            chance[new] = weight * self._chance(own[new], order - 1)
        return chance

    def predict(self, texts: pa.Array) -> dict:
        """Language, score and whether the text is like the language's own, for each text."""
        words = words_of(texts)
        word, group = letter_groups(words.vocabulary)
        keys, place = np.unique(group, return_inverse=True)
        surprise = -np.log(self._chance(keys, ORDER)) if len(self.langs) else np.zeros((len(keys), 0))
        size = len(words.vocabulary)
        letters = words.total(np.bincount(word, minlength=size))
        entropy = np.stack(
            [words.total(np.bincount(word, s[place], minlength=size)) for s in surprise.T] or [np.zeros(len(texts))], axis=1
        ) / np.maximum(letters, 1)[:, None]
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(texts)), best]
        odds = np.exp(-(entropy - least[:, None]) * np.minimum(letters, 50)[:, None])
        known = (letters > 0) & bool(self.langs)
        usual = np.full(len(texts), np.inf)
        if self.langs:
            usual = self.usual[best] + 4 * self.spread[best] / np.sqrt(np.maximum(letters, 1)) + 0.5
        return {
            "lang_pred": [self.langs[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)],
            "score": np.where(known, 1 / odds.sum(axis=1), 0.0),
            "typical": known & (least <= usual),
        }


def train_languages(docs: DataFrame) -> KneserNey:
    """Models from every text of ``docs`` with a language; letter groups are counted on the workers.

    Every group counts, however rare, so a small language is not crowded out.
    """
    counts = (
        docs.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(_count, "lang string, letters bigint, n bigint")
        .groupBy("lang", "letters")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    langs = sorted(counts["lang"].unique().to_pylist())
    lang = np.searchsorted(langs, counts["lang"].to_numpy()) if langs else np.zeros(0, np.int64)
    return KneserNey(langs, lang, counts["letters"].to_numpy().view(np.uint64), counts["n"].to_numpy())


def identify_languages(docs: DataFrame, model: KneserNey) -> DataFrame:
    """``doc_id, lang_pred, score, typical`` for every whole text of ``docs``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if no language was learned. ``typical`` is false for a text whose
    cross-entropy is far above that of the language's training texts; callers
    that want rejection treat such texts as unknown.
    """
    held = shared(docs.sparkSession, model)

    def run(batches):
        languages = held()
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | languages.predict(batch["text"]))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, typical boolean"
    )
