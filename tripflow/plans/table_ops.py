"""Single table operations applied to the trip tables, each as a small job.

These are the building blocks the larger jobs are made of, run on their own:
picking, renaming and typing columns, filtering, sampling, de-duplicating,
ordering, joining requests with outcomes, stacking, views, file round trips,
saved stage lists and whole-table branches.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import cell_token
from tripflow.operators.columns import CastColumns, DropColumns, RenameColumns, SelectColumns
from tripflow.operators.combine import GroupCount, Join, Union
from tripflow.operators.features import AddMinutes, DurationUnits, RequestCount, SlotOfHour, TimeFeatures
from tripflow.operators.io import DropView, Preview, ReadView, SaveToParquet, SaveToView
from tripflow.operators.rows import (
    DedupByKey,
    DistinctRows,
    DropNulls,
    DropOutliers,
    FilterRows,
    SampleRows,
    SortRows,
)
from tripflow.plans.pipe import Branch, chain, has_column
from tripflow.plans.preparation import prepare_inputs
from tripflow.plans.trips import (
    COORDINATE_NAMES,
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    TYPED_TRIP_COLUMNS,
    TYPED_TRIPS_SQL,
    typed_columns,
    typed_trips,
)
from tripflow.session import job_dir, use_utc
from tripflow.sources.readers import read_table

# Columns of the prediction feed a scoring job keeps, in order.
FEED_COLUMNS = ["id", "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                "dropoff_latitude", "passenger_count"]
# Columns the trip tables do not need downstream (the last is not a column of them at all).
UNUSED_COLUMNS = ["vendor_id", "store_and_fwd_flag", "fare_amount"]
# Renames of the preparation job, applied in order; later entries act on earlier results.
PREPARATION_RENAMES = [
    ("pickup_longitude", "pickup_lon"), ("pickup_latitude", "pickup_lat"),
    ("dropoff_longitude", "dropoff_lon"), ("dropoff_latitude", "dropoff_lat"),
    ("trip_duration", "duration_sec"), ("duration_sec", "duration_s"), ("tip_amount", "tip"),
]
# Columns stacked from both trip tables when building the distance lookup.
POINT_COLUMNS = ["id", "pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
                 "dropoff_latitude"]


def _raw(spark: SparkSession, tables_dir: str, table: str = "trip_records") -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, table)


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_trips(_raw(spark, tables_dir))


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction feed's scoring columns, in list order."""
    return SelectColumns(FEED_COLUMNS).transform(_raw(spark, tables_dir, "trip_requests"))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips without vendor and forwarding flag; absent names are ignored."""
    return DropColumns(UNUSED_COLUMNS).transform(_raw(spark, tables_dir))


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips renamed by the preparation map, applied in order."""
    return RenameColumns(PREPARATION_RENAMES).transform(_raw(spark, tables_dir))


def drop_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with duration strictly between 90 and 7200 seconds."""
    stage = DropOutliers("trip_duration", MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)
    return stage.transform(_typed(spark, tables_dir))


def drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with all ten fields present (no NULL, no NaN)."""
    return DropNulls(TYPED_TRIP_COLUMNS).transform(_typed(spark, tables_dir))


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips carrying passengers and a positive duration."""
    return FilterRows("passenger_count > 0 AND trip_duration > 0").transform(_typed(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded Bernoulli sample of about half the completed trips, decided by each row's place in its file."""
    trips = spark.read.parquet(f"{tables_dir.rstrip('/')}/trip_records.parquet")
    placed = trips.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("__place"))
    return SampleRows(0.5, seed=17, key="__place").transform(placed).drop("__place")


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips without exact repeats."""
    return DistinctRows().transform(_raw(spark, tables_dir))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole completed-trip row per id."""
    return DedupByKey(["id"]).transform(_raw(spark, tables_dir))


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips by duration, shortest first, unknown durations first of all."""
    return SortRows(["trip_duration"]).transform(_typed(spark, tables_dir))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per raw (vendor, passenger count) text pair."""
    return GroupCount(["vendor_id", "passenger_count"], "trips").transform(_raw(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints up to 20 completed trips untruncated and passes the table on."""
    return Preview(20, truncate=False).transform(_raw(spark, tables_dir))


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips written to a Parquet folder, replacing it, and read back."""
    return SaveToParquet(job_dir(spark, tables_dir, "typed_trips")).transform(_typed(spark, tables_dir))


def view_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips registered as a view, read back by name, then the view dropped."""
    name = f"typed_trips_{uuid.uuid4().hex[:8]}"
    return chain([SaveToView(name), ReadView(name), DropView(name)]).transform(_typed(spark, tables_dir))


def feed_stages() -> PipelineModel:
    """Select, rename and type the prediction feed's scoring columns."""
    return chain([
        SelectColumns(["id", "passenger_count", "pickup_datetime", *COORDINATE_NAMES]),
        RenameColumns(COORDINATE_NAMES),
        CastColumns({"passenger_count": "int", "pickup_datetime": "timestamp",
                     **{short: "double" for short in COORDINATE_NAMES.values()}}),
    ])


def stage_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed stages saved, loaded back, and applied to the prediction feed."""
    path = job_dir(spark, tables_dir, "feed_stages")
    feed_stages().write().overwrite().save(path)
    return PipelineModel.load(path).transform(_raw(spark, tables_dir, "trip_requests"))


def phase_branch(train: bool) -> Branch:
    """Training keeps the label as ``duration_sec``; prediction drops it. Decided for the whole table."""
    keep = ["id", "pickup_datetime"]
    return Branch(
        train,
        then=[SelectColumns([*keep, "trip_duration"]), RenameColumns({"trip_duration": "duration_sec"}),
              CastColumns({"pickup_datetime": "timestamp", "duration_sec": "int"})],
        otherwise=[SelectColumns(keep), CastColumns({"pickup_datetime": "timestamp"})],
    )


def branch_on_flag(spark: SparkSession, tables_dir: str, train: bool = True) -> DataFrame:
    """Completed trips down the training branch (or the prediction one when ``train`` is false)."""
    return phase_branch(train).transform(_raw(spark, tables_dir))


def label_in_minutes() -> Branch:
    """Replaces ``duration_sec`` by whole minutes, only when the table has that column."""
    return Branch(has_column("duration_sec"), then=[
        DurationUnits("minute", "duration_sec", "duration_min"),
        DropColumns(["duration_sec"]),
    ])


def branch_on_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training inputs with the label turned into minutes by the schema branch."""
    return label_in_minutes().transform(prepare_inputs(spark, tables_dir, "train", scope="branch_on_schema"))


def _requests_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "trip_requests").select("id", "pickup_datetime", "received_at")


def _outcomes_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw(spark, tables_dir, "trip_outcomes").select("id", "trip_duration", "recorded_at")


def _join(spark: SparkSession, tables_dir: str, how: str, right_ids_only: bool = False) -> DataFrame:
    right = _outcomes_side(spark, tables_dir)
    if right_ids_only:
        right = right.select("id")
    return Join(right, ["id"], how).transform(_requests_side(spark, tables_dir))


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests paired with their recorded outcomes."""
    return _join(spark, tables_dir, "inner")


def join_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request, with its outcomes where there are any."""
    return _join(spark, tables_dir, "left")


def join_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outcome, with its requests where there are any."""
    return _join(spark, tables_dir, "right")


def join_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request and every outcome, matched where possible."""
    return _join(spark, tables_dir, "full")


def join_semi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests with at least one outcome, each once per occurrence."""
    return _join(spark, tables_dir, "left_semi", right_ids_only=True)


def join_anti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests without any outcome."""
    return _join(spark, tables_dir, "left_anti", right_ids_only=True)


def join_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model candidate paired with every raw vendor text of completed trips.

    The candidate grid is a fixed, small table, so Spark replicates it; the
    vendor texts are de-duplicated with a map-side aggregation first.
    """
    grid = _raw(spark, tables_dir, "tuning_grid")
    vendors = _raw(spark, tables_dir).select("vendor_id").distinct()
    return Join(vendors, how="cross").transform(grid)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip points of completed trips stacked with those of requests, duplicates kept."""
    trips = _raw(spark, tables_dir).select(*POINT_COLUMNS)
    requests = _raw(spark, tables_dir, "trip_requests").select(*POINT_COLUMNS)
    return Union(requests).transform(trips)


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of each typed pickup time."""
    parts = {"pickup_date": "date", "year": "year", "month": "month", "day_of_month": "day_of_month",
             "day_of_week": "day_of_week", "hour": "hour", "minute": "minute", "second": "second"}
    typed = _typed(spark, tables_dir).select("id", "pickup_datetime")
    return TimeFeatures("pickup_datetime", named_parts=parts).transform(typed)


def _typed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir, "trip_requests")
    return raw.select("id", typed_columns(raw)["pickup_datetime"].alias("pickup_datetime"))


def add_minutes(spark: SparkSession, tables_dir: str, minutes: int = -15) -> DataFrame:
    """Each request's pickup time, to the whole second, shifted by ``minutes``."""
    return AddMinutes(minutes, "pickup_datetime", "pickup_shifted").transform(_typed_requests(spark, tables_dir))


def slot_of_hour(spark: SparkSession, tables_dir: str, size_min: int = 15) -> DataFrame:
    """Each request's slot of the hour."""
    stage = SlotOfHour(size_min, "pickup_datetime", "slot_of_hour")
    return stage.transform(_typed_requests(spark, tables_dir))


def duration_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's duration text in whole minutes and whole hours."""
    raw = _raw(spark, tables_dir).select("id", "trip_duration")
    out = chain([DurationUnits("minute", "trip_duration", "duration_min"),
                 DurationUnits("hour", "trip_duration", "duration_hours")]).transform(raw)
    return out.select("id", "duration_min", "duration_hours")


def request_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request with the number of requests from its level-6 pickup cell in its 15-minute slot."""
    raw = _raw(spark, tables_dir, "trip_requests")
    exprs = typed_columns(raw)
    typed = raw.select(
        "id",
        cell_token(exprs["pickup_lat"], exprs["pickup_lon"], 6).alias("pickup_cell_6"),
        exprs["pickup_datetime"].alias("pickup_datetime"),
    )
    return RequestCount(15, "pickup_cell_6", "pickup_datetime", "request_count").transform(typed)


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results

_T = f"({TYPED_TRIPS_SQL})"
_REQ_TS = (
    "CASE WHEN regexp_full_match(regexp_replace(pickup_datetime, '^\\s+|\\s+$', '', 'g'), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(regexp_replace(pickup_datetime, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S') END"
)

SELECTED_FEED_SQL = f"SELECT {', '.join(FEED_COLUMNS)} FROM trip_requests"
TRIPS_WITHOUT_UNUSED_SQL = (
    "SELECT id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude, "
    "dropoff_longitude, dropoff_latitude, trip_duration FROM trip_records"
)
RENAMED_TRIPS_SQL = (
    "SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude AS pickup_lon, "
    "pickup_latitude AS pickup_lat, dropoff_longitude AS dropoff_lon, dropoff_latitude AS dropoff_lat, "
    "store_and_fwd_flag, trip_duration AS duration_s FROM trip_records"
)
TRIPS_WITHIN_BOUNDS_SQL = f"SELECT * FROM {_T} WHERE trip_duration > 90 AND trip_duration < 7200"
COMPLETE_TRIPS_SQL = (
    f"SELECT * FROM {_T} WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in TYPED_TRIP_COLUMNS)
    + " AND " + " AND ".join(f"NOT isnan({c})" for c in COORDINATE_NAMES.values())
)
TRIPS_WITH_PASSENGERS_SQL = f"SELECT * FROM {_T} WHERE passenger_count > 0 AND trip_duration > 0"
DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM trip_records"
TYPED_TRIPS_ORDERED_SQL = f"SELECT * FROM {_T}"
TRIPS_PER_VENDOR_PASSENGERS_SQL = (
    "SELECT vendor_id, passenger_count, count(*) AS trips FROM trip_records GROUP BY ALL"
)
RAW_TRIPS_SQL = "SELECT * FROM trip_records"
TYPED_TRIPS_ROUNDTRIP_SQL = f"SELECT * FROM {_T}"
FEED_STAGES_SQL = f"""
SELECT id,
       CASE WHEN regexp_full_match(regexp_replace(passenger_count, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(passenger_count, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS passenger_count,
       {_REQ_TS} AS pickup_datetime,
       {', '.join(
           f"CASE WHEN regexp_full_match(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g'), "
           f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g') "
           f"AS DOUBLE) END AS {short}" for raw, short in COORDINATE_NAMES.items())}
FROM trip_requests
"""
TRAIN_BRANCH_SQL = f"SELECT id, pickup_datetime, trip_duration AS duration_sec FROM {_T}"
_REQ = "(SELECT id, pickup_datetime, received_at FROM trip_requests)"
_OUT = "(SELECT id, trip_duration, recorded_at FROM trip_outcomes)"
REQUESTS_WITH_OUTCOMES_SQL = f"SELECT * FROM {_REQ} JOIN {_OUT} USING (id)"
REQUESTS_LEFT_OUTCOMES_SQL = f"SELECT * FROM {_REQ} LEFT JOIN {_OUT} USING (id)"
REQUESTS_RIGHT_OUTCOMES_SQL = (
    f"SELECT o.id, r.pickup_datetime, r.received_at, o.trip_duration, o.recorded_at "
    f"FROM {_REQ} r RIGHT JOIN {_OUT} o ON r.id = o.id"
)
REQUESTS_FULL_OUTCOMES_SQL = f"SELECT * FROM {_REQ} FULL JOIN {_OUT} USING (id)"
REQUESTS_SEMI_OUTCOMES_SQL = f"SELECT * FROM {_REQ} r WHERE EXISTS (SELECT 1 FROM trip_outcomes o WHERE o.id = r.id)"
REQUESTS_ANTI_OUTCOMES_SQL = (
    f"SELECT * FROM {_REQ} r WHERE NOT EXISTS (SELECT 1 FROM trip_outcomes o WHERE o.id = r.id)"
)
CANDIDATES_BY_VENDOR_SQL = (
    "SELECT g.*, v.vendor_id FROM tuning_grid g CROSS JOIN (SELECT DISTINCT vendor_id FROM trip_records) v"
)
STACKED_POINTS_SQL = (
    f"SELECT {', '.join(POINT_COLUMNS)} FROM trip_records "
    f"UNION ALL SELECT {', '.join(POINT_COLUMNS)} FROM trip_requests"
)
PICKUP_CALENDAR_SQL = f"""
SELECT id, pickup_datetime, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(day(pickup_datetime) AS INTEGER) AS day_of_month,
       CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(minute(pickup_datetime) AS INTEGER) AS minute,
       CAST(second(pickup_datetime) AS INTEGER) AS second
FROM {_T}
"""
SHIFTED_PICKUPS_SQL = (
    f"SELECT id, pickup_datetime, date_trunc('second', pickup_datetime) - INTERVAL 15 MINUTE AS pickup_shifted "
    f"FROM (SELECT id, {_REQ_TS} AS pickup_datetime FROM trip_requests)"
)
PICKUP_SLOTS_SQL = (
    f"SELECT id, pickup_datetime, CAST(floor(minute(pickup_datetime) / 15) AS BIGINT) AS slot_of_hour "
    f"FROM (SELECT id, {_REQ_TS} AS pickup_datetime FROM trip_requests)"
)
_DUR = (
    "CASE WHEN regexp_full_match(regexp_replace(trip_duration, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN TRY_CAST(regexp_replace(trip_duration, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)
DURATION_UNITS_SQL = (
    f"SELECT id, round({_DUR} / 60.0, 0) AS duration_min, round({_DUR} / 3600.0, 0) AS duration_hours "
    f"FROM trip_records"
)
