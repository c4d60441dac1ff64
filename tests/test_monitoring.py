"""Fleet planning and monitoring jobs: DuckDB statements, laws, and small rows with known results."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from tripflow.plans import fleet, forecasts, models, monitoring, outcomes, preparation
from tripflow.session import job_dir


def moment(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("tables", ["odd_dir", "sf001"])
@pytest.mark.parametrize("job,sql", [(fleet.fleet_peak, fleet.FLEET_PEAK_SQL),
                                     (monitoring.field_quality, monitoring.FIELD_QUALITY_SQL)])
def test_job_matches_its_statement(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_matches(job(spark, folder), folder, sql)


def test_busiest_moment_across_midnight_and_at_equal_times(spark):
    # made-up trips: one ends as another starts, one crosses midnight, one ends exactly at midnight, one is repeated
    rows = [("a", "2024-01-01 10:00:00", 600), ("b", "2024-01-01 10:10:00", 600), ("b", "2024-01-01 10:10:00", 600),
            ("b", "2024-01-01 09:00:00", 500), ("c", "2024-01-01 23:50:00", 1200), ("d", "2024-01-01 23:50:00", 600)]
    trips = spark.createDataFrame(rows, "id string, at string, trip_duration int").select(
        "id", F.to_timestamp("at").alias("pickup_datetime"), "trip_duration")
    got = {str(r.day): (r.trips, r.peak, str(r.peak_at)) for r in fleet.busiest_moments(trips).select(
        "day", "trips", "peak", F.date_format("peak_at", "yyyy-MM-dd HH:mm:ss").alias("peak_at")).collect()}
    assert got == {"2024-01-01": (4, 2, "2024-01-01 23:50:00"), "2024-01-02": (1, 1, "2024-01-02 00:00:00")}


def test_forecasts_cover_the_demand_and_beat_repeating_the_last_count(spark, sf001):
    rows = fleet.demand_forecast(spark, sf001).persist()
    demand = fleet.demand_counts(fleet.read_table(spark, sf001, "trip_requests"))
    before = demand.select("pickup_cell_6", F.timestamp_add("MINUTE", F.lit(15), "slot_start").alias("slot_start"),
                           F.col("requests").alias("last"))
    known = rows.where("requests IS NOT NULL").join(before, ["pickup_cell_6", "slot_start"], "left")
    got = known.agg(F.sum("requests").alias("total"), F.avg("abs_error").alias("mine"), F.count("*").alias("n"),
                    F.avg(F.abs(F.col("requests") - F.coalesce("last", F.lit(0)))).alias("repeating")).first()
    assert got.total == demand.agg(F.sum("requests")).first()[0]
    assert got.n > 500 and got.mine < got.repeating
    assert rows.where("forecast IS NULL OR forecast < 0 OR isnan(forecast)").count() == 0
    latest = demand.agg(F.max("slot_start")).first()[0]
    assert rows.where(F.col("requests").isNull() != (F.col("slot_start") > F.lit(latest))).count() == 0
    assert rows.count() == rows.select("pickup_cell_6", "slot_start").distinct().count()


def test_forecasts_rest_on_earlier_slots_only(spark):
    # made-up demand of one cell; the second table differs from the sixth slot on
    start = moment("2024-01-01 00:00:00")

    def forecasts(counts):
        rows = [("89c3", start + dt.timedelta(minutes=15 * k), n) for k, n in enumerate(counts) if n]
        demand = spark.createDataFrame(rows, "pickup_cell_6 string, slot_start timestamp, requests bigint")
        return [r.forecast for r in fleet.next_slot_forecasts(demand).orderBy("slot_start").collect()]

    assert forecasts([3, 1, 4, 1, 5, 9, 2])[:6] == forecasts([3, 1, 4, 1, 5, 70, 80])[:6]


def features(spark, rows):
    schema = ("pickup_cell_6 string, dropoff_cell_6 string, distance float, month int, day_of_month int, "
              "day_of_week int, hour int, requests_pickup_cell bigint, requests_dropoff_cell bigint")
    return spark.createDataFrame(rows, schema)


def test_input_gaps_on_small_rows(spark):
    # made-up features: distances move up, one pickup cell in two is new, hours are missing on one side
    train = features(spark, [("a", "z", 1.0, 1, 1, 1, 5, 1, 1), ("b", "z", 2.0, 1, 1, 1, 6, 1, 1)])
    predict = features(spark, [("a", "z", 2.0, 1, 1, 1, None, 1, 1), ("c", None, 3.0, 1, 1, 1, None, 1, 1)])
    there = {r.feature: r for r in monitoring.input_gaps(train, predict).collect()}
    back = {r.feature: r for r in monitoring.input_gaps(predict, train).collect()}
    assert set(there) == set(models.RAW_INPUTS)
    assert {k: r.gap for k, r in there.items()} == {k: r.gap for k, r in back.items()}
    assert (there["distance"].gap, there["distance"].train_mean, there["distance"].predict_mean) == (0.5, 1.5, 2.5)
    assert there["pickup_cell_6"].gap == 0.5 and there["pickup_cell_6"].train_mean is None
    assert there["dropoff_cell_6"].gap == 0 and there["dropoff_cell_6"].predict_null_share == 0.5
    assert there["hour"].gap is None and there["hour"].predict_mean is None and there["hour"].train_mean == 5.5
    assert there["month"].gap == 0


def test_equal_or_empty_features_have_no_gap(spark):
    side = features(spark, [("a", "z", 1.5, 1, 2, 3, 4, 5, 6), ("b", "y", 0.1, 2, 3, 4, 5, 6, 7)] * 3)
    assert all(r.gap == 0 for r in monitoring.input_gaps(side, side).collect())
    none = monitoring.input_gaps(side.limit(0), side).collect()
    assert len(none) == len(models.RAW_INPUTS)
    assert all(r.gap is None and r.train_mean is None and r.predict_null_share == 0 for r in none)


def test_drift_and_refit_agree_with_the_judged_requests(spark, sf001):
    total = outcomes.outcome_mae(spark, sf001).first()
    days = monitoring.outcome_drift(spark, sf001).collect()
    assert all(d.pickup_date is not None for d in days) and sum(d.matched for d in days) == total.matched
    assert sum(abs(d.mean_error) * d.matched for d in days) / total.matched <= total.mae + 1e-9
    in_use = models.saved_model(spark, job_dir(spark, sf001, "model"))
    row = monitoring.refresh_model(spark, sf001).first()
    assert row.labelled == total.matched and 0 < row.judged < 0.2 * row.labelled
    assert row.promoted == (row.candidate_mae < row.current_mae)
    assert models.saved_model(spark, job_dir(spark, sf001, "model")) == in_use
    assert PipelineModel.load(models.saved_model(spark, job_dir(spark, sf001, "refresh_model/model")))


def small_tables(folder, source: str) -> str:
    """A copy of the tables of ``source`` that no job has run on, so no model is saved for them."""
    for name in ("trip_records", "trip_requests", "trip_outcomes"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [monitoring.refresh_model, forecasts.prediction_ranges])
def test_first_model_learns_from_the_features_of_the_job(spark, sf0001, tmp_path, monkeypatch, job):
    phases, prepare = [], preparation.prepare_inputs

    def noted(spark, tables, phase, *args, **options):
        phases.append(phase)
        return prepare(spark, tables, phase, *args, **options)

    monkeypatch.setattr(preparation, "prepare_inputs", noted)
    tables = small_tables(tmp_path, sf0001)
    assert job(spark, tables).count() > 0
    assert phases.count("train") == 1
    assert models.saved_model(spark, job_dir(spark, tables, "model"))


def test_requests_are_prepared_once_for_scoring(spark, sf0001, monkeypatch):
    tagged, prepared = spark.sparkContext.accumulator(0), outcomes.prepared_inputs

    def counted(cell):
        tagged.add(1)
        return cell

    monkeypatch.setattr(outcomes, "prepared_inputs", lambda *a: prepared(*a).withColumn(
        "pickup_cell_6", F.udf(counted, "string")("pickup_cell_6")))
    scored = outcomes.scored_requests(spark, sf0001, models.load_or_train(spark, sf0001), "prepared_once/predictions")
    assert tagged.value == scored.count()
