"""Watching the data and the duration model: unreadable fields, drifting inputs, ageing predictions, refits."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.typing import strip
from tripflow.plans.models import (
    CELL_INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    RAW_INPUTS,
    SEED,
    fit_duration_model,
    load_or_train,
    save_model,
    score,
    split_part,
    usable_rows,
)
from tripflow.plans.outcomes import current_outcomes, judged_requests, scored_requests
from tripflow.plans.preparation import PREDICT, TRAIN, extract_features
from tripflow.plans.trips import COORDINATE_NAMES, STRIP_SQL, TYPED_FIELDS_SQL, typed_columns
from tripflow.session import job_dir, use_utc
from tripflow.sources.readers import read_table
from tripflow.sources.sinks import write_parquet

TRIP_TABLES = ["trip_records", "trip_requests", "trip_outcomes"]
# Raw text fields that the trip jobs type.
TYPED_FIELDS = ["vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", *COORDINATE_NAMES,
                "trip_duration"]


# ---------------------------------------------------------------------------
# Raw fields


def readability(raw: DataFrame, table_name: str) -> DataFrame:
    """Per raw field of ``raw``: values missing, unreadable and readable, and the commonest unreadable text.

    One pass over the table; equal texts are counted before the shuffle, and
    readable values carry no text at all. An empty table gives zeros.
    """
    typed = typed_columns(raw)
    fields = [c for c in TYPED_FIELDS if c in raw.columns]
    entries = []
    for name in fields:
        text = strip(name)
        value = typed[COORDINATE_NAMES.get(name, name)]
        missing = F.col(name).isNull() | (text == "")
        state = F.when(missing, "missing").when(value.isNull(), "unreadable").otherwise("readable")
        entries.append(F.struct(F.lit(name).alias("column_name"), state.alias("state"),
                                F.when(~missing & value.isNull(), text).alias("text")))
    counts = raw.select(F.explode(F.array(*entries)).alias("e")).groupBy("e.column_name", "e.state", "e.text").agg(
        F.count(F.lit(1)).alias("n"))
    zeros = raw.sparkSession.createDataFrame([(c, "readable", None, 0) for c in fields],
                                             "column_name string, state string, text string, n bigint")

    def total(state: str) -> F.Column:
        return F.sum(F.when(F.col("state") == state, F.col("n")).otherwise(0)).alias(state)

    top = F.min(F.when(F.col("state") == "unreadable", F.struct(-F.col("n"), F.col("text"))))["text"]
    return counts.unionByName(zeros).groupBy("column_name").agg(
        F.sum("n").alias("total"), total("missing"), total("unreadable"), total("readable"),
        top.alias("top_unreadable"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw values of each trip table are missing or cannot be typed, before jobs turn them into NULL."""
    use_utc(spark)
    return reduce(DataFrame.unionByName, [readability(read_table(spark, tables_dir, t), t) for t in TRIP_TABLES])


# ---------------------------------------------------------------------------
# Model inputs


def input_gaps(train: DataFrame, predict: DataFrame) -> DataFrame:
    """Each model input compared between two sets of features: share of NULLs, mean, and a gap from 0 to 1.

    The gap of a number is the largest difference between the two cumulative
    distributions; that of a cell is half the sum of the differences between its
    shares. Both rest on counts per distinct value. The window of a number runs
    over its distinct values: distances come in steps of 0.01, the others are
    calendar parts or counts. A side without values has no mean and no gap.
    """
    def counted(side: DataFrame, name: str, other: str) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"),
                            F.lit(None).cast("string").alias("cell")) for c in NUMERIC_INPUTS]
        entries += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"),
                             F.col(c).alias("cell")) for c in CELL_INPUTS]
        rows = side.select(F.explode(F.array(*entries)).alias("e")).groupBy("e.feature", "e.number", "e.cell")
        return rows.agg(F.count(F.lit(1)).alias(name)).withColumn(other, F.lit(0).cast("bigint"))

    empty = train.sparkSession.createDataFrame(
        [(c, None, None, 0, 0) for c in RAW_INPUTS],
        "feature string, number double, cell string, train bigint, predict bigint")
    values = counted(train, "train", "predict").unionByName(counted(predict, "predict", "train")).unionByName(empty)
    values = values.groupBy("feature", "number", "cell").agg(F.sum("train").alias("train"),
                                                             F.sum("predict").alias("predict"))
    present = F.col("number").isNotNull() | F.col("cell").isNotNull()

    def known(side: str) -> F.Column:
        return F.sum(F.when(present, F.col(side)).otherwise(0))

    sides = ("train", "predict")
    totals = values.groupBy("feature").agg(
        *[F.try_divide(F.sum(s) - known(s), F.sum(s)).alias(f"{s}_null_share") for s in sides],
        *[F.try_divide(F.sum(F.col("number") * F.col(s)), known(s)).alias(f"{s}_mean") for s in sides],
        *[known(s).alias(f"{s}_known") for s in sides],
    )
    shares = values.where(present).join(F.broadcast(totals), "feature")  # one row per model input
    ordered = Window.partitionBy("feature").orderBy("number")

    def difference(count) -> F.Column:
        return F.abs(F.try_divide(count("train"), F.col("train_known"))
                     - F.try_divide(count("predict"), F.col("predict_known")))

    numbers = shares.where("number IS NOT NULL").withColumn("d", difference(lambda s: F.sum(s).over(ordered)))
    cells = shares.where("cell IS NOT NULL").withColumn("d", difference(F.col))
    gaps = numbers.groupBy("feature").agg(F.max("d").alias("gap")).unionByName(
        cells.groupBy("feature").agg(F.when(F.sum("d").isNotNull(), F.least(F.sum("d") / 2, F.lit(1.0))).alias("gap")))
    return totals.join(gaps, "feature", "left").select(
        "feature", "train_null_share", "predict_null_share", "train_mean", "predict_mean", "gap")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the duration model is fed values unlike those it learned from."""
    train, predict = (extract_features(spark, tables_dir, phase, scope="feature_drift") for phase in (TRAIN, PREDICT))
    return input_gaps(train, predict)


# ---------------------------------------------------------------------------
# Predictions


def drift_by_day(judged: DataFrame) -> DataFrame:
    """Mean recorded minus predicted minutes per pickup day; positive when trips took longer than predicted."""
    return judged.where(F.col("actual").isNotNull()).groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("matched"), F.avg(F.col("actual") - F.col("prediction")).alias("mean_error"))


def outcome_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed error of the duration model per pickup day, to see it age."""
    predictions = scored_requests(spark, tables_dir, load_or_train(spark, tables_dir), "outcome_drift/predictions")
    current = current_outcomes(spark, tables_dir, "outcome_drift/outcomes")
    return drift_by_day(judged_requests(predictions, current, ["pickup_date"]))


def refreshed(features: DataFrame, labelled: DataFrame, current: PipelineModel, model_path: str,
              seed: int = SEED) -> DataFrame:
    """Refits the duration tree with ``labelled`` requests and keeps whichever model predicts held-out ones better.

    A seeded share of the labelled ids is held out of the refit and judges both
    models. The better one is saved at ``model_path``; ties keep the current one.
    """
    part = split_part("id", seed)
    columns = ["id", *RAW_INPUTS, LABEL]
    train = usable_rows(features).where(part == "train").select(*columns)
    recent = labelled.where(part == "train").select(*columns)
    candidate = fit_duration_model(train.unionByName(recent), seed=seed)
    held = labelled.where(part == "test").select(*columns)
    both = score(candidate, score(current, held, "current"), "candidate")
    errors = both.agg(F.count(F.lit(1)).alias("judged"),
                      *[F.avg(F.abs(F.col(LABEL) - F.col(m))).alias(f"{m}_mae") for m in ("current", "candidate")])
    report = labelled.agg(F.count(F.lit(1)).alias("labelled")).crossJoin(errors).withColumn(  # one row each
        "promoted", F.coalesce(F.col("candidate_mae") < F.col("current_mae"), F.lit(False)))
    row = report.first()
    save_model(candidate if row["promoted"] else current, model_path)
    return labelled.sparkSession.createDataFrame([row], report.schema)


def refresh_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit of the duration model with the outcomes recorded since; the model in use is left as it is."""
    features = extract_features(spark, tables_dir, TRAIN, scope="refresh_model")
    current = load_or_train(spark, tables_dir, features)
    predictions = scored_requests(spark, tables_dir, current, "refresh_model/predictions")
    judged = judged_requests(predictions, current_outcomes(spark, tables_dir, "refresh_model/outcomes"), RAW_INPUTS)
    labelled = write_parquet(judged.where(F.col("actual").isNotNull()).withColumnRenamed("actual", LABEL),
                             job_dir(spark, tables_dir, "refresh_model/labelled"))
    return refreshed(features, labelled, current, job_dir(spark, tables_dir, "refresh_model/model"))


# ---------------------------------------------------------------------------
# DuckDB statement of the field report

TABLE_FIELDS = {"trip_records": TYPED_FIELDS,
                "trip_requests": [c for c in TYPED_FIELDS if c not in ("dropoff_datetime", "trip_duration")],
                "trip_outcomes": ["dropoff_datetime", "trip_duration"]}


def _field_sql(table: str, name: str) -> str:
    text = STRIP_SQL.format(c=name)
    return f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS total,
       coalesce(sum(n) FILTER (coalesce(s, '') = ''), 0)::BIGINT AS missing,
       coalesce(sum(n) FILTER (s != '' AND v IS NULL), 0)::BIGINT AS unreadable,
       coalesce(sum(n) FILTER (s != '' AND v IS NOT NULL), 0)::BIGINT AS readable,
       first(s ORDER BY n DESC, s) FILTER (s != '' AND v IS NULL) AS top_unreadable
FROM (SELECT {text} AS s, {TYPED_FIELDS_SQL[COORDINATE_NAMES.get(name, name)]} AS v, count(*) AS n
      FROM {table} GROUP BY ALL)"""


FIELD_QUALITY_SQL = " UNION ALL ".join(_field_sql(t, c) for t, fields in TABLE_FIELDS.items() for c in fields)
