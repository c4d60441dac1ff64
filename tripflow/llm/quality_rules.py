"""Rule-based document filter whose limits follow each language and source.

Fixed rules reject texts that are too short or repeat themselves. The other
limits are not fixed: mergeable quantile sketches of each measure are built per
(language, source) and merged upwards to the language and to the whole corpus.
A document is dropped when a measure lies far outside what is usual for its
group; a group with few documents uses the limits of the level above.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import encode, map_texts, stored, window_hashes, words_of

#: Symbols that mark up, mask or separate rather than spell words.
SYMBOLS = r"[#*$%&|<>]"
#: Measure: how far beyond the usual range a text may lie in any group.
SLACK = {"symbol_ratio": 0.05, "dup_line_ratio": 0.3, "mean_word_chars": 4.0}
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: Documents from which a group has limits of its own.
MIN_GROUP = 100
SKETCH_SIZE = 800


def _repeated_words(words) -> np.ndarray:
    """Per text, the words that stand in a five-word window found twice or more in it."""
    h, inside = window_hashes(words, words.code, WINDOW)
    h = h ^ (words.row[: len(h)].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    ordered = np.sort(h[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.code), bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, h), len(twice) - 1)
        starts = np.flatnonzero(inside & (twice[at] == h))
        for k in range(WINDOW):
            covered[starts + k] = True
    return np.bincount(words.row[covered], minlength=words.n_texts)


def _lines(texts) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines with a word, and those of them that equal an earlier line."""
    texts = pc.fill_null(texts, "")
    lines = encode(pc.split_pattern(texts, "\n"), len(texts))
    worded = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), ""))[lines.code]
    size = max(1, len(lines.vocabulary))
    key = lines.row[worded] * size + lines.code[worded]
    first = np.unique(key) // size
    n_lines = np.bincount(lines.row[worded], minlength=len(texts))
    return n_lines, n_lines - np.bincount(first, minlength=len(texts))


def _measure(batch) -> dict:
    words = words_of(batch["text"])
    n_lines, n_dup_lines = _lines(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "lang": batch["lang"],
        "source": batch["source"],
        "n_words": words.total(),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)).astype(np.int64),
        "n_symbols": words.total(pc.count_substring_regex(words.vocabulary, SYMBOLS)).astype(np.int64),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeated_words(words),
    }


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every whole text; a null text counts as empty."""
    return map_texts(
        docs.select("doc_id", "lang", "source", "text"),
        _measure,
        "doc_id bigint, lang string, source string, n_words bigint, word_chars bigint, "
        "n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint",
    )


def _limits(sketch: str, slack: float):
    """Three times the upper half of the middle range beyond it, and the slack; null without values."""
    q = F.kll_sketch_get_quantile_double(F.col(sketch), F.array(F.lit(0.5), F.lit(0.75)))
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, q[1] + 3 * (q[1] - q[0]) + slack)


def group_limits(measures: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Per (lang, source), the largest usual value of each measure.

    Groups with fewer than ``min_group`` documents get the limits of their
    language, and small languages those of the whole corpus.
    """
    own = measures.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *(F.kll_sketch_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in SLACK),
    )
    own = stored(own, "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m, F.lit(SKETCH_SIZE)).alias(m) for m in SLACK)]

    def limits(df, level):
        return [F.col("n").alias(f"{level}_n"), *(_limits(m, s).alias(f"{level}_{m}") for m, s in SLACK.items())]

    by_lang = own.groupBy("lang").agg(*merged)
    overall = own.agg(*merged)
    return (
        own.select("lang", "source", *limits(own, "own"))
        .join(by_lang.select(F.col("lang").alias("l"), *limits(by_lang, "lang")), F.col("lang").eqNullSafe(F.col("l")))
        .join(F.broadcast(overall.select(*limits(overall, "all"))))  # a single row
        .select(
            "lang",
            "source",
            *(
                F.when(F.col("own_n") >= min_group, F.col(f"own_{m}"))
                .when(F.col("lang_n") >= min_group, F.col(f"lang_{m}"))
                .otherwise(F.col(f"all_{m}"))
                .alias(f"most_{m}")
                for m in SLACK
            ),
        )
    )


def apply_rules(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Counts and verdict of every document.

    Takes ``doc_id, text, lang, source`` (others are ignored) and returns one
    row per input row: the counts, ``base_failed`` (too short or repetitive),
    the three measures with the limits of the document's group, and ``kept``.
    Null and empty texts have no words and fail. A null language or source is
    a group of its own. An empty table gives an empty result.
    """
    measures = text_measures(docs)
    measures = measures.select(
        "*",
        (F.col("n_symbols") / F.nullif(F.col("word_chars"), F.lit(0))).alias("symbol_ratio"),
        (F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))).alias("dup_line_ratio"),
        (F.col("word_chars") / F.nullif(F.col("n_words"), F.lit(0))).alias("mean_word_chars"),
    )
    measures = stored(measures, "quality-measures")
    limits = group_limits(measures, min_group).withColumnsRenamed({"lang": "l", "source": "s"})
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    usual = F.lit(True)
    for m in SLACK:
        usual = usual & F.coalesce(F.col(m) <= F.col(f"most_{m}"), F.lit(True))
    return (
        measures.join(
            limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left"
        )
        .drop("l", "s")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & usual)
    )
