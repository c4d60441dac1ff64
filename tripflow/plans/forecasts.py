"""How far the duration model can be trusted: its error month by month, and a range around each prediction."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.models import (
    LABEL,
    SEED,
    TUNING_PARALLELISM,
    fit_duration_model,
    load_or_train,
    score,
    split_part,
    usable_rows,
)
from tripflow.plans.preparation import PREDICT, TRAIN, extract_features, features_of, prepared_inputs
from tripflow.session import job_dir, use_utc
from tripflow.sources.readers import read_table
from tripflow.sources.sinks import write_parquet

BACKTEST_SCHEMA = "month_start date, train_rows bigint, test_rows bigint, mae double, baseline_mae double"

# Share of trips that a range is to hold.
RANGE_SHARE = 0.9
# Held-out trips that a range rests on at least.
RANGE_ROWS = 200


# ---------------------------------------------------------------------------
# Replaying the past


def backtest(usable: DataFrame, seed: int = SEED) -> list[tuple]:
    """For each ``month_start`` but the first, the error on its rows of a model fitted on all earlier ones.

    Next to it stands the error of always predicting the mean of the earlier
    rows. Only totals per month reach the driver; the fits run side by side.
    """
    months = usable.groupBy("month_start").agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("minutes"))
    months = months.orderBy("month_start").collect()

    def run(k: int) -> tuple:
        month, earlier = months[k], months[:k]
        rows = sum(m.n for m in earlier)
        model = fit_duration_model(usable.where(F.col("month_start") < F.lit(month.month_start)), seed=seed)
        scored = score(model, usable.where(F.col("month_start") == F.lit(month.month_start)))
        guesses = (F.col("prediction"), F.lit(sum(m.minutes for m in earlier) / rows))
        errors = scored.agg(*[F.avg(F.abs(F.col(LABEL) - guess)) for guess in guesses]).first()
        return month.month_start, rows, month.n, *errors

    with ThreadPoolExecutor(max_workers=TUNING_PARALLELISM) as pool:
        return list(pool.map(run, range(1, len(months))))


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the duration model's error would have been in each month, had it been fitted at its start."""
    use_utc(spark)
    inputs = prepared_inputs(read_table(spark, tables_dir, "trip_records"), None, TRAIN)
    dated = inputs.withColumn("month_start", F.trunc("pickup_datetime", "month"))
    usable = write_parquet(usable_rows(features_of(dated, ("month_start",))),
                           job_dir(spark, tables_dir, "monthly_backtest/features"))
    return spark.createDataFrame(backtest(usable), BACKTEST_SCHEMA)


# ---------------------------------------------------------------------------
# Ranges


def calibrated_ranges(scored: DataFrame, share: float = RANGE_SHARE, least: int = RANGE_ROWS) -> list[tuple]:
    """Ranges of minutes by predicted minutes: ``(from prediction, low, high)``, ascending.

    ``scored`` holds trips the model has not learned from. Trips of one tree leaf
    share their prediction; neighbouring leaves are taken together until a range rests
    on ``least`` trips. It leaves out equal shares of the shortest and the longest.
    """
    leaves = scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("n")).orderBy("prediction").collect()
    starts, held = [], 0  # at most a leaf each
    for leaf in leaves:
        if not starts or held >= least:
            starts.append(leaf.prediction)
            held = 0
        held += leaf.n
    if not starts:
        return []
    if len(starts) > 1 and held < least:
        starts.pop()
    tails = [(1 - share) / 2, (1 + share) / 2]
    start = F.array_max(F.filter(F.array(*map(F.lit, starts)), lambda s: s <= F.col("prediction")))
    ranges = scored.groupBy(start.alias("start")).agg(F.percentile_approx(LABEL, tails, 10_000).alias("ends"))
    return sorted((r.start, *(max(0.0, float(end)) for end in r.ends)) for r in ranges.collect())


def range_of(prediction: Column, ranges: list[tuple]) -> tuple[Column, Column]:
    """The low and high end of the range that belongs to a prediction; the prediction itself without any ranges."""
    own = F.greatest(prediction, F.lit(0.0))
    low, high = (own, own) if not ranges else (F.lit(ranges[0][1]), F.lit(ranges[0][2]))
    for start, *ends in ranges[1:]:
        low, high = (F.when(prediction >= start, end).otherwise(lower)
                     for end, lower in zip(ends, (low, high), strict=True))
    return tuple(F.when(prediction.isNotNull(), end) for end in (low, high))


def prediction_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted durations of all requests with the range of minutes that holds about 90% of such trips."""
    features = extract_features(spark, tables_dir, TRAIN, scope="prediction_ranges")
    model = load_or_train(spark, tables_dir, features)
    ranges = calibrated_ranges(score(model, usable_rows(features).where(split_part("id") == "test")))
    scored = score(model, extract_features(spark, tables_dir, PREDICT, scope="prediction_ranges"))
    low, high = range_of(F.col("prediction"), ranges)
    return scored.withColumns({"low_min": low, "high_min": high})
