"""Text quality by regularised quadratic discriminant analysis.

A text becomes a dozen transformed statistics. Good and bad texts each have a
mean and a covariance, shrunk towards the common variances; the score is the
difference of the two Gaussian log-densities, made a probability on the
training rows. The covariances are factored once and travel as Cholesky
factors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import map_texts, stored, window_hashes, words_of

STATISTICS = [
    "words", "word_chars", "symbols", "capitals", "echoes", "repeats", "distinct", "endings", "digits", "word_spread",
]
SHRINKAGE = 0.1
RIDGE = 0.02
ACCEPT = 0.7


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Share of a whole, stretched near zero where the differences matter."""
    return np.log1p(20 * part / np.maximum(whole, 1))


def _statistics(batch) -> dict:
    words = words_of(batch["text"])
    own, n, code, row = words.vocabulary, words.total(), words.code, words.row
    chars = np.asarray(pc.utf8_length(own), dtype=np.float64)
    upper = np.asarray(pc.and_(pc.equal(own, pc.utf8_upper(own)), pc.not_equal(own, pc.utf8_lower(own)))) & (chars > 1)
    echo = np.r_[False, (code[1:] == code[:-1]) & (row[1:] == row[:-1])][: len(code)]
    h, inside = window_hashes(words, code, 5)
    h = h[inside] ^ row[: len(h)][inside].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    ordered = np.sort(h)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(h), bool)
    if len(twice):
        repeated = twice[np.minimum(np.searchsorted(twice, h), len(twice) - 1)] == h
    distinct = np.unique(row * max(1, len(own)) + code) // max(1, len(own))
    total, squares = words.total(chars), words.total(chars**2)
    mean = total / np.maximum(n, 1)
    values = {
        "words": np.log1p(n),
        "word_chars": np.log1p(mean),
        "symbols": _share(words.total(pc.count_substring_regex(own, r"[^\p{L}\p{N}.,;:'’-]")), total),
        "capitals": _share(words.total(upper), n),
        "echoes": _share(np.bincount(row[echo], minlength=len(n)), n),
        "repeats": _share(np.bincount(row[: len(inside)][inside][repeated], minlength=len(n)), n),
        "distinct": np.bincount(distinct, minlength=len(n)) / np.maximum(n, 1),
        "endings": _share(words.total(pc.match_substring_regex(own, r"[.!?]$")), n),
        "digits": _share(words.total(pc.count_substring_regex(own, r"\p{N}")), total),
        "word_spread": np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean**2, 0)) / 4,
    }
    rows = np.stack([values[name] for name in STATISTICS], axis=1)
    ends = np.arange(0, rows.size + 1, len(STATISTICS), dtype=np.int32)
    return {"doc_id": batch["doc_id"], "x": pa.ListArray.from_arrays(ends, rows.ravel())}


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the vector ``x`` of ``STATISTICS``; a null text counts as empty."""
    return map_texts(docs.select(F.col("doc_id").cast("bigint"), "text"), _statistics, "doc_id bigint, x array<double>")


@dataclass
class QualityModel:
    """Means and inverse Cholesky factors of the bad and the good class, and the scale of the score."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Difference of the log-densities, compressed so that far-off texts do not rule the scale."""
        density = [
            -0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) - d
            for m, f, d in zip(self.means, self.factors, self.log_dets, strict=True)
        ]
        raw = density[1] - density[0]
        return np.sign(raw) * np.log1p(np.abs(raw))

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(x) + self.offset, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last one is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(x.shape[1])
    penalty = np.r_[np.full(len(beta) - 1, ridge), 1e-3]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (y - p)) - penalty * beta
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        beta += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on all rows of ``labels`` (``doc_id, quality``) that have statistics.

    Only class sums and a histogram of margins reach the driver. Returns None
    if one of the classes 0 and 1 has no row.
    """
    d = len(STATISTICS)
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality").join(statistics, "doc_id")
    x = [F.col("x")[i] for i in range(d)]
    sums = known.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.sum(v) for v in x)).alias("s"),
        F.array(*(F.sum(x[i] * x[j]) for i in range(d) for j in range(i, d))).alias("q"),
    )
    found = {r.quality: r for r in sums.collect()}
    if len(found) < 2:
        return None
    means, spreads, counts = [], [], []
    for label in (0, 1):
        n, s = found[label].n, np.array(found[label].s)
        square = np.zeros((d, d))
        square[np.triu_indices(d)] = found[label].q
        square = square + np.triu(square, 1).T
        means.append(s / n)
        spreads.append(square / n - np.outer(s / n, s / n))
        counts.append(n)
    common = np.diag(np.average([np.diag(s) for s in spreads], axis=0, weights=counts))
    factors, log_dets = [], []
    for spread, n in zip(spreads, counts, strict=True):
        share = min(1.0, SHRINKAGE + d / n)
        lower = np.linalg.cholesky((1 - share) * spread + share * common + RIDGE**2 * np.eye(d))
        factors.append(np.linalg.inv(lower))
        log_dets.append(np.log(np.diag(lower)).sum())
    model = QualityModel(np.array(means), np.array(factors), np.array(log_dets))

    def bins(batches):
        for batch in batches:
            if batch.num_rows:
                margin = model.margin(np.asarray(batch["x"].flatten()).reshape(-1, d))
                yield pa.RecordBatch.from_pydict({"quality": batch["quality"], "bin": np.round(margin * 10).astype(np.int32)})

    rows = (
        known.select(F.col("quality").cast("int"), "x").mapInArrow(bins, "quality int, bin int")
        .groupBy("quality", "bin").count().toArrow()
    )
    values = rows["bin"].to_numpy()[:, None] / 10
    slope, offset = fit_logistic(values, rows["quality"].to_numpy(), rows["count"].to_numpy())
    model.slope, model.offset = max(slope, 1e-3), offset
    return model


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for every document, learned from ``labels`` alone.

    The score is the probability of quality 1; from 0.7 on a text is accepted.
    Null and empty texts are scored like any text without words. Without rows
    of both classes every text scores 1. Repeated rows are scored each.
    """
    statistics = stored(text_statistics(docs), "text-statistics")
    model = train_quality(statistics, labels)

    def run(batches):
        for batch in batches:
            x = np.asarray(batch["x"].flatten()).reshape(-1, len(STATISTICS))
            score = model.score(x) if model else np.ones(len(x))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= ACCEPT).astype(np.int32)}
            )

    return statistics.mapInArrow(run, "doc_id bigint, score double, predicted int")
