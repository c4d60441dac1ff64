"""Recorded trip outcomes: the current outcome per trip, and how well scored requests did.

Outcomes arrive after trips end, may repeat, and may be corrected by a later
recording. The current table keeps, per id, the recording with the greatest
``recorded_at`` (ties: greatest duration text, then dropoff text, NULLs
lowest). That choice is a maximum, so merging in any order or batches, or
merging the same rows twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.temporal import duration_in
from tripflow.functions.typing import parse_integer, parse_timestamp
from tripflow.plans.models import load_or_train, predict_durations_of
from tripflow.plans.preparation import PREDICT, features_of, prepared_inputs
from tripflow.session import job_dir, use_utc
from tripflow.sources.readers import read_table
from tripflow.sources.keyed import KeyedTable
from tripflow.sources.sinks import write_parquet

# The order deciding which recording of an id is current, most significant first.
RECENCY_ORDER = ["recorded_at", "trip_duration", "dropoff_datetime"]


def latest_raw(outcomes: DataFrame) -> DataFrame:
    """One raw outcome row per id: the greatest by ``RECENCY_ORDER``.

    A single aggregation with map-side partial maxima, so an id recorded many
    times never gathers its rows in one place.
    """
    best = F.max(F.struct(*[F.col(c) for c in RECENCY_ORDER])).alias("best")
    return outcomes.groupBy("id").agg(best).select("id", *[F.col(f"best.{c}").alias(c) for c in RECENCY_ORDER])


def typed_outcomes(raw_latest: DataFrame) -> DataFrame:
    """Current outcomes with the dropoff as timestamp and the duration as int seconds."""
    return raw_latest.select(
        "id",
        parse_timestamp("dropoff_datetime").alias("dropoff_datetime"),
        parse_integer("trip_duration").alias("duration_sec"),
        "recorded_at",
    )


def current_outcomes(spark: SparkSession, tables_dir: str, folder: str = "outcomes/table") -> DataFrame:
    """Upserts the recorded outcomes into the outcomes table at ``folder`` and returns it typed.

    The table keeps outcomes merged by earlier runs; merging the same rows
    again changes nothing.
    """
    use_utc(spark)
    table = KeyedTable(job_dir(spark, tables_dir, folder), latest_raw)
    return typed_outcomes(table.merge(read_table(spark, tables_dir, "trip_outcomes")))


def latest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current outcome per trip id, merged into the outcomes table folder and read back."""
    return current_outcomes(spark, tables_dir)


def precedence(requests: DataFrame) -> Column:
    """Orders the rows of a request id: the greatest is the first received; of equal times, the greatest raw text."""
    text = [c for c in requests.columns if c not in ("id", "received_at")]
    return F.struct((-F.unix_micros("received_at")).alias("earliest"), *text)


def scored_requests(spark: SparkSession, tables_dir: str, model: PipelineModel, folder: str) -> DataFrame:
    """All requests scored by ``model``, with their pickup date and precedence, written to ``folder``."""
    use_utc(spark)
    requests = read_table(spark, tables_dir, "trip_requests")
    ordered = requests.withColumn("precedence", precedence(requests))
    inputs = prepared_inputs(ordered, None, PREDICT, ("precedence",))
    dated = inputs.withColumn("pickup_date", F.to_date("pickup_datetime"))
    # the features read their rows twice, to count the demand and to attach it
    stored = write_parquet(dated, job_dir(spark, tables_dir, f"{folder}_inputs"))
    features = features_of(stored, ("pickup_date", "precedence"))
    return predict_durations_of(model, features, job_dir(spark, tables_dir, folder))


def judged_requests(predictions: DataFrame, current: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Scored request ids with their prediction and their current recorded duration in whole minutes.

    A request sent again may name other points, so an id's prediction is that
    of its row with the greatest ``precedence`` among those that have one.
    Columns named in ``carry`` come from the same row. ``actual`` is NULL where
    no readable duration was recorded.
    """
    chosen = F.max(F.struct("precedence", "prediction", *carry)).alias("row")
    scored = predictions.where(F.col("prediction").isNotNull()).groupBy("id").agg(chosen)
    actual = current.where(F.col("duration_sec").isNotNull()).select(
        "id", duration_in(F.col("duration_sec"), "minute").alias("actual"))
    return scored.select("id", *[F.col(f"row.{c}").alias(c) for c in ("prediction", *carry)]).join(actual, "id", "left")


def outcome_error(predictions: DataFrame, current: DataFrame) -> DataFrame:
    """Scored requests, those with a recorded duration, and the mean absolute error of these."""
    return judged_requests(predictions, current).agg(
        F.count(F.lit(1)).alias("scored_requests"),
        F.count("actual").alias("matched"),
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("mae"),
    )


def outcome_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the scored requests against the durations recorded after the trips."""
    predictions = scored_requests(spark, tables_dir, load_or_train(spark, tables_dir), "outcome_mae/predictions")
    return outcome_error(predictions, current_outcomes(spark, tables_dir, "outcome_mae/outcomes"))


# DuckDB statement of the current outcome per id.
LATEST_OUTCOMES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY recorded_at DESC, trip_duration DESC NULLS LAST,
                                                      dropoff_datetime DESC NULLS LAST) AS rn
  FROM trip_outcomes)
SELECT id,
       CASE WHEN regexp_full_match(regexp_replace(dropoff_datetime, '^\\s+|\\s+$', '', 'g'),
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(regexp_replace(dropoff_datetime, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
       END AS dropoff_datetime,
       CASE WHEN regexp_full_match(regexp_replace(trip_duration, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(trip_duration, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS duration_sec,
       recorded_at
FROM ranked WHERE rn = 1
"""
