"""Toxicity scores from weak supervision.

Many weak voters look at a text: a list of insults, their disguised spellings,
and words and word beginnings found to be typical of texts labelled toxic. A
generative model estimates from the votes alone how accurate each voter is and
which voters repeat each other, and gives every training text a probability. A
linear classifier learned from these probabilities scores all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import shared, slices, string_hashes, words_of
from tripflow.llm.quality_classifier import fit_logistic

#: Insults and slurs in the languages that web text holds most of.
INSULTS = (
    "idiot idiots moron morons imbecile stupid dumb loser losers scum trash worthless pathetic disgusting clown "
    "retard bastard bitch whore slut asshole dickhead shithead fuck fucking fucker motherfucker cunt vermin "
    "connard connasse salope salaud encule pute ordure abruti cretin debile "
    "arschloch hurensohn schlampe wichser missgeburt abschaum dummkopf vollidiot trottel "
    "gilipollas cabron imbecil puta mierda pendejo idiota escoria estupido hijodeputa"
).split()
#: Signs used for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
#: Texts of each class that the words and voters are learned from, in expectation.
FIT_TEXTS = 10_000
#: A typical word is this many times as frequent in toxic texts as in clean ones.
MIN_RATIO = 20
#: It stands before at least so many different words; each step up has voters of its own.
CONTEXTS = (4, 8, 16)
BEGINNINGS = (4, 5)
VOTERS = 2 + len(CONTEXTS) * (1 + len(BEGINNINGS))
ACCEPT = 0.7


def _plain(vocabulary: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The letters of each word in lower case, and the same with disguised letters read."""
    lower = pc.utf8_lower(vocabulary)
    letters = pc.replace_substring_regex(lower, r"[^\p{L}]+", "")
    odd = np.flatnonzero(np.asarray(pc.match_substring_regex(lower, r"\p{L}[013457@$!]+\p{L}")))
    read = np.full(len(lower), "", dtype=object)
    for k in odd.tolist():
        read[k] = "".join(c for c in lower[k].as_py().translate(DISGUISE) if c.isalpha())
    return letters, pa.array(read, pa.string())


def _features(letters: pa.Array) -> list[pa.Array]:
    """Each word whole, and its beginnings marked by a dash if it goes on."""
    length = pc.utf8_length(letters)
    found = [letters]
    for n in BEGINNINGS:
        start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(letters, 0, n), "-", "")
        found.append(pc.if_else(pc.greater(length, n), start, ""))
    return found


def _count_words(batches):
    """Uses of each word and beginning in toxic and clean texts, and the kinds of words that follow in toxic ones."""
    for batch in slices(batches):
        words = words_of(batch["text"])
        toxic = np.asarray(batch["toxic"])[words.row] == 1
        letters, _ = _plain(words.vocabulary)
        within = np.r_[words.row[1:] == words.row[:-1], False][: len(words.row)]
        after = np.where(within, np.roll(string_hashes(words.vocabulary)[words.code] % np.uint64(61), -1), 61).astype(np.int64)
        for kind in _features(letters):
            coded = kind.dictionary_encode()
            code, size = np.asarray(coded.indices)[words.code], len(coded.dictionary)
            follows = np.unique(code[toxic] * 64 + after[toxic])
            kinds = np.zeros(size, np.int64)
            np.bitwise_or.at(kinds, follows // 64, np.int64(1) << (follows % 64))
            yield pa.RecordBatch.from_pydict({
                "word": coded.dictionary,
                "n_toxic": np.bincount(code[toxic], minlength=size),
                "n_clean": np.bincount(code[~toxic], minlength=size),
                "follows": kinds,
            })


def typical_words(texts: DataFrame) -> list[list[str]]:
    """Words and beginnings that mark the toxic among ``texts`` (``text, toxic``), by steps of ``CONTEXTS``.

    A word must occur before different words, so that copies of one text do
    not make all its words typical. All that are found count; there are no more
    than the words of ``texts``, which are to be a bounded sample.
    """
    counts = (
        texts.select("text", "toxic")
        .mapInArrow(_count_words, "word string, n_toxic bigint, n_clean bigint, follows bigint")
        .groupBy("word")
        .agg(F.sum("n_toxic").alias("t"), F.sum("n_clean").alias("c"), F.bit_count(F.bit_or("follows")).alias("kinds"))
    )
    whole = counts.where("word NOT LIKE '%-'").agg(F.sum("t"), F.sum("c")).first()
    if not whole[0] or not whole[1]:
        return [[] for _ in CONTEXTS]
    ratio = (F.col("t") / whole[0]) / ((F.col("c") + 0.5) / whole[1])
    found = counts.where((F.col("kinds") >= CONTEXTS[0]) & (ratio >= MIN_RATIO) & (F.length("word") > 2))
    rows = found.orderBy(F.desc("kinds"), "word").collect()
    ends = [*CONTEXTS[1:], 64]
    return [[r.word for r in rows if low <= r.kinds < end] for low, end in zip(CONTEXTS, ends, strict=True)]


@dataclass
class ToxicityModel:
    """The voters' word lists and the linear classifier over their votes."""

    typical: list[list[str]]
    weights: np.ndarray

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Per text and voter, the number of words it objects to."""
        words = words_of(texts)
        letters, read = _plain(words.vocabulary)
        insults = pa.array(INSULTS)
        found = [pc.is_in(letters, insults), pc.is_in(read, insults)]
        parts = [pa.array(part, pa.string()) for part in self.typical]
        for kind in _features(letters):
            found += [pc.is_in(kind, part) for part in parts]
        return np.stack([words.total(f) for f in found], axis=1)

    def score(self, votes: np.ndarray) -> np.ndarray:
        x = np.column_stack([inputs(votes), np.ones(len(votes))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def inputs(votes: np.ndarray) -> np.ndarray:
    """What the classifier sees: whether each voter objects, and how often any does."""
    return np.column_stack([votes > 0, np.log1p(votes.sum(axis=1))]).astype(float)


def label_model(votes: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of being toxic for each row of yes-or-no votes, without any label.

    Expectation maximisation finds how often each voter objects to toxic and to
    clean texts. Voters that agree beyond what the class explains share their
    weight, so that several forms of one word list do not count several times.
    """
    seen, place, times = np.unique(votes > 0, axis=0, return_inverse=True, return_counts=True)
    v, times = seen.astype(float), times.astype(float)
    belief = np.where(v.any(axis=1), 0.9, 0.02)
    share = np.ones(v.shape[1])
    for step in range(rounds):
        weight = np.stack([(1 - belief) * times, belief * times])
        total = weight.sum(axis=1)
        rate = (weight @ v + [[0.01], [0.5]]) / (total[:, None] + 1)
        if step % 10 == 9:
            left = v - np.stack([1 - belief, belief], axis=1) @ rate
            cover = (left * times[:, None]).T @ left / times.sum()
            scale = np.sqrt(np.maximum(np.diag(cover), 1e-9))
            together = np.clip(cover / np.outer(scale, scale), 0, 1)
            share = 1 / np.maximum(together.sum(axis=1), 1)
        logs = np.log(rate), np.log(1 - rate)
        odds = (v * (logs[0][1] - logs[0][0]) + (1 - v) * (logs[1][1] - logs[1][0])) @ share
        odds += np.log((total[1] + 1) / (total[0] + 1))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief[place.ravel()]


def train_toxicity(docs: DataFrame, labels: DataFrame, fit_texts: int = FIT_TEXTS) -> ToxicityModel:
    """Learn from up to about ``fit_texts`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The sample is drawn by a
    hash of doc_id, so it is small enough to send to the scan of ``docs``.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    limit = F.when(F.col("toxic") == 1, fit_texts / max(1, sizes.get(1, 0))).otherwise(fit_texts / max(1, sizes.get(0, 0)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit * (1 << 30)).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    voters = ToxicityModel(typical_words(texts), np.zeros(VOTERS + 2))

    def vote(batches):
        for batch in slices(batches):
            votes = voters.votes(batch["text"])
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "votes": pa.array(votes.tolist(), pa.list_(pa.float64()))})

    rows = texts.select("text", "toxic").mapInArrow(vote, "toxic int, votes array<double>").toArrow()
    votes = np.array(rows["votes"].to_pylist(), float).reshape(-1, VOTERS)
    if not len(votes):
        votes = np.vstack([np.zeros(VOTERS), np.eye(VOTERS)])
        belief = votes.any(axis=1).astype(float)
    else:
        belief = label_model(votes)
    weights = fit_logistic(inputs(votes), belief, np.ones(len(votes)), ridge=0.1)
    if len(sizes) == 2 and len(rows):
        # the labels set the scale of the score, so that 0.7 means seven in ten
        x = np.column_stack([inputs(votes), np.ones(len(votes))]) @ weights
        truth = rows["toxic"].to_numpy()
        share = np.where(truth == 1, sizes[1] / max(1, truth.sum()), sizes[0] / max(1, (1 - truth).sum()))
        slope, offset = fit_logistic(x[:, None], truth, share / share.mean(), ridge=1e-3)
        if slope > 0:
            weights = weights * slope
            weights[-1] += offset
    return ToxicityModel(voters.typical, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text of ``docs``.

    The score is the probability of being toxic, ``predicted`` is 1 from 0.7
    on. Null and empty texts have no votes and get the lowest score. Repeated
    rows are scored each.
    """
    held = shared(docs.sparkSession, model)

    def run(batches):
        voters = held()
        for batch in slices(batches):
            score = voters.score(voters.votes(batch["text"]))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= ACCEPT).astype(np.int32)}
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double, predicted int")
