"""Month-by-month replay of the duration model and the ranges around its predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.plans import forecasts, models, outcomes


def test_backtest_learns_from_earlier_months_only(spark, sf001):
    rows = forecasts.monthly_backtest(spark, sf001).orderBy("month_start").collect()
    assert len(rows) > 2 and all(isinstance(r.month_start, dt.date) and r.month_start.day == 1 for r in rows)
    for row, after in zip(rows, rows[1:]):
        assert row.train_rows + row.test_rows == after.train_rows
    usable = models.usable_rows(models._train_features(spark, sf001, "backtest_test")).count()
    assert rows[-1].train_rows + rows[-1].test_rows == usable
    assert all(r.mae > 0 and r.baseline_mae > 0 for r in rows)


def test_ranges_hold_their_share_of_the_trips(spark):
    # made-up scores: two large leaves and one that is too small for a range of its own
    rows = [(10.0, float(m)) for m in range(1000)] + [(20.0, float(m)) for m in range(5000, 6000)] + [(30.0, 9000.0)] * 5
    ranges = forecasts.calibrated_ranges(spark.createDataFrame(rows, "prediction double, duration_min double"))
    assert [r[0] for r in ranges] == [10.0, 20.0]
    assert abs(ranges[0][1] - 50) <= 1 and abs(ranges[0][2] - 950) <= 1 and ranges[1][1] > 5000
    asked = spark.createDataFrame([(5.0,), (10.0,), (25.0,), (None,)], "prediction double")
    low, high = forecasts.range_of(F.col("prediction"), ranges)
    found = asked.select(low, high).collect()
    assert [tuple(r) for r in found] == [ranges[0][1:], ranges[0][1:], ranges[1][1:], (None, None)]
    none = forecasts.calibrated_ranges(spark.createDataFrame([], "prediction double, duration_min double"))
    assert none == [] and asked.select(*forecasts.range_of(F.col("prediction"), none)).first()[0] == 5.0


def test_most_outcomes_lie_in_the_range_of_their_prediction(spark, data_root):
    tables = f"{data_root}/sf0.1"
    ranges = forecasts.prediction_ranges(spark, tables)
    assert ranges.where("(prediction IS NULL) != (low_min IS NULL) OR low_min < 0 OR low_min > high_min").count() == 0
    actual = outcomes.latest_outcomes(spark, tables).where("duration_sec IS NOT NULL").select(
        "id", (F.round(F.col("duration_sec") / 60)).alias("actual"))
    joined = ranges.where("prediction IS NOT NULL").join(actual, "id")
    inside, width = joined.agg(F.avg(F.col("actual").between(F.col("low_min"), F.col("high_min")).cast("double")),
                               F.avg(F.col("high_min") - F.col("low_min"))).first()
    labels = models._train_features(spark, tables, "ranges_test")
    ends = labels.agg(F.percentile(models.LABEL, [0.05, 0.95])).first()[0]
    print(inside, width, ends)
    assert 0.85 <= inside <= 0.95 and width < ends[1] - ends[0]
