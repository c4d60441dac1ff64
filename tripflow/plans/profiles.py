"""Profiles of completed trips and requests: counts, histograms, means, duplicates and sketches.

Each profile is one aggregation; Spark combines partial aggregates on the map
side, so a hot value (one taxi stand holds a tenth of all pickups) never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import parent_token
from tripflow.functions.temporal import duration_in, slot_start
from tripflow.operators.lookup import stored_lookup
from tripflow.plans.trips import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    TYPED_TRIPS_SQL,
    cleaned,
    plausible,
    typed_columns,
    typed_trips,
    with_cells,
    with_end_cells,
)
from tripflow.session import use_utc
from tripflow.sources.readers import TRIP_RECORD_COLUMNS, read_table

# Upper bound of the duration histogram view, in seconds (exclusive).
HISTOGRAM_MAX_SECONDS = 6000
# Cell levels the project uses.
PROJECT_LEVELS = (6, 12, 14, 18)
# Quantiles the duration profile reports.
DURATION_QUANTILES = (0.5, 0.9, 0.99)
# Requests received more than this many minutes after pickup are late.
LATE_AFTER_MINUTES = 60


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return typed_trips(read_table(spark, tables_dir, "trip_records"))


def _within(c: F.Column, lo: int, hi: int) -> F.Column:
    return (c > lo) & (c < hi)


def trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips in total and within the 90-7200 s and 90-3600 s windows (strict)."""
    d = F.col("trip_duration")
    return _typed(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(_within(d, MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)).alias("within_2h"),
        F.count_if(_within(d, MIN_TRIP_SECONDS, 3600)).alias("within_1h"),
    )


def trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per calendar month of pickup, labelled yyyy-MM; NULL times form one group."""
    return (
        _typed(spark, tables_dir)
        .groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per hour of day of pickup, ascending with NULL first."""
    return (
        _typed(spark, tables_dir)
        .groupBy(F.hour("pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per exact duration within (0, 6000) s, ascending."""
    d = F.col("trip_duration")
    return (
        _typed(spark, tables_dir)
        .where(_within(d, 0, HISTOGRAM_MAX_SECONDS))
        .groupBy("trip_duration")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("trip_duration")
    )


def distinct_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct durations overall (NULL counts as one) and within (90, 6000) s."""
    values = _typed(spark, tables_dir).select("trip_duration").distinct()
    return values.agg(
        F.count(F.lit(1)).alias("distinct_all"),
        F.count_if(_within(F.col("trip_duration"), MIN_TRIP_SECONDS, HISTOGRAM_MAX_SECONDS)).alias("distinct_90_6000"),
    )


def mean_duration_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per vendor, NULL vendor being one group."""
    return _typed(spark, tables_dir).groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("mean_duration")
    )


def mean_duration_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean of known durations, in seconds and in whole minutes."""
    return _typed(spark, tables_dir).agg(
        F.count("trip_duration").alias("rows_with_duration"),
        F.avg("trip_duration").alias("mean_seconds"),
        F.avg(duration_in(F.col("trip_duration"), "minute")).alias("mean_minutes"),
    )


def duplicate_trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more raw rows, with their row count and number of distinct versions.

    Rows are first counted per id, which shuffles only the ids. Whole rows are
    then compared only for the ids seen twice or more. Both steps are combined
    on the map side and no per-id row list is ever gathered.
    """
    raw = read_table(spark, tables_dir, "trip_records")
    counts = raw.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    repeated = stored_lookup(counts.where(F.col("rows") >= 2), "repeated-ids")
    candidates = raw.join(repeated.select("id"), "id", "left_semi")
    versions = candidates.groupBy(*TRIP_RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(per_id, "id").select("id", "rows", "versions")


def approx_distinct_cells(spark: SparkSession, tables_dir: str, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct level-14 pickup cells per pickup day (HyperLogLog++ sketches)."""
    typed = _typed(spark, tables_dir)
    tagged = with_cells(typed.select("pickup_datetime", "pickup_lat", "pickup_lon"), "pickup_lat", "pickup_lon",
                        {"cell": 14})
    return (
        tagged.where(F.col("pickup_datetime").isNotNull() & F.col("cell").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.approx_count_distinct("cell", relative_error).alias("cells"))
    )


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of cleaned durations; each is an actual input value.

    Spark's quantile sketch bounds the rank error by n / accuracy.
    """
    durations = plausible(_typed(spark, tables_dir)).select("trip_duration")
    qs = list(DURATION_QUANTILES)
    est = durations.agg(F.percentile_approx("trip_duration", qs, accuracy).alias("values"))
    return est.select(F.posexplode("values").alias("pos", "trip_duration")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("pos") + 1).alias("quantile"), "trip_duration"
    )


def pickup_counts_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per non-NULL cell at levels 6, 12, 14 and 18.

    The finest level is tagged once per row (one S2 evaluation); coarser cells
    are derived from counted level-18 cells, so after the first, map-side
    combined aggregation only one row per busy fine cell is left to process.
    """
    typed = _typed(spark, tables_dir)
    points = typed.select("pickup_lat", "pickup_lon")
    fine = with_cells(points, "pickup_lat", "pickup_lon", {"cell": max(PROJECT_LEVELS)})
    fine_counts = fine.where(F.col("cell").isNotNull()).groupBy("cell").agg(F.count(F.lit(1)).alias("trips"))
    per_level = fine_counts.select(
        F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), parent_token("cell", lv).alias("cell"))
                            for lv in PROJECT_LEVELS])).alias("c"),
        "trips",
    )
    return per_level.groupBy(F.col("c.level").alias("level"), F.col("c.cell").alias("cell")).agg(
        F.sum("trips").alias("trips")
    )


def pickup_demand_by_slot(spark: SparkSession, tables_dir: str, slot_size_min: int = 15) -> DataFrame:
    """Pickups per level-6 cell and 15-minute slot start."""
    typed = _typed(spark, tables_dir)
    tagged = with_cells(typed.select("pickup_datetime", "pickup_lat", "pickup_lon"), "pickup_lat", "pickup_lon",
                        {"pickup_cell_6": 6})
    return (
        tagged.where(F.col("pickup_cell_6").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy("pickup_cell_6", slot_start("pickup_datetime", slot_size_min).alias("slot_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def route_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and duration mean, min and max per directed route between level-6 cells of clean trips."""
    clean = cleaned(_typed(spark, tables_dir))
    routes = with_end_cells(clean, [("pickup_lat", "pickup_lon", {"pickup_cell_6": 6}),
                                    ("dropoff_lat", "dropoff_lon", {"dropoff_cell_6": 6})])
    return (
        routes.where(F.col("pickup_cell_6").isNotNull() & F.col("dropoff_cell_6").isNotNull())
        .groupBy("pickup_cell_6", "dropoff_cell_6")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_duration").alias("mean_duration"),
            F.min("trip_duration").alias("min_duration"),
            F.max("trip_duration").alias("max_duration"),
        )
    )


def busiest_pickup_cells(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` level-14 pickup cells by trips, ties by token; ranked from 1.

    The cut keeps per-partition tops and merges them, never sorting all cells.
    """
    typed = _typed(spark, tables_dir)
    tagged = with_cells(typed.select("pickup_lat", "pickup_lon"), "pickup_lat", "pickup_lon", {"pickup_cell_14": 14})
    counts = tagged.where(F.col("pickup_cell_14").isNotNull()).groupBy("pickup_cell_14").agg(
        F.count(F.lit(1)).alias("trips")
    )
    best = counts.orderBy(F.col("trips").desc(), F.col("pickup_cell_14").asc()).limit(top)
    # at most ``top`` rows reach this window
    order = Window.orderBy(F.col("trips").desc(), F.col("pickup_cell_14").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "pickup_cell_14", "trips")


def late_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per pickup day, with how many arrived over an hour late or before pickup."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "trip_requests")
    pickup = typed_columns(raw)["pickup_datetime"]
    typed = raw.select(pickup.alias("pickup_datetime"), "received_at")
    late_at = F.timestamp_add("MINUTE", F.lit(LATE_AFTER_MINUTES), F.col("pickup_datetime"))
    return typed.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("received_at") > late_at).alias("late"),
        F.count_if(F.col("received_at") < F.col("pickup_datetime")).alias("early"),
    )


def weekly_demand_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed-trip pickups and mean clean duration per level-6 cell, day of week and hour.

    A dispatch view of the week: where and when trips start, and how long the
    plausible ones last. Rows without a cell or time are left out.
    """
    typed = _typed(spark, tables_dir)
    tagged = with_cells(typed, "pickup_lat", "pickup_lon", {"pickup_cell_6": 6})
    ok = (F.col("trip_duration") > MIN_TRIP_SECONDS) & (F.col("trip_duration") < MAX_TRIP_SECONDS)
    return (
        tagged.where(F.col("pickup_cell_6").isNotNull() & F.col("pickup_datetime").isNotNull())
        .groupBy("pickup_cell_6", F.dayofweek("pickup_datetime").alias("day_of_week"),
                 F.hour("pickup_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(F.when(ok, F.col("trip_duration"))).alias("mean_duration"))
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results

_T = f"({TYPED_TRIPS_SQL})"

TRIP_PROFILE_SQL = f"""
SELECT count(*) AS trips,
       count(*) FILTER (WHERE trip_duration > 90 AND trip_duration < 7200) AS within_2h,
       count(*) FILTER (WHERE trip_duration > 90 AND trip_duration < 3600) AS within_1h
FROM {_T}
"""

TRIPS_BY_MONTH_SQL = f"SELECT strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS trips FROM {_T} GROUP BY 1"

TRIPS_BY_HOUR_SQL = f"SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS trips FROM {_T} GROUP BY 1"

DURATION_HISTOGRAM_SQL = (
    f"SELECT trip_duration, count(*) AS trips FROM {_T} WHERE trip_duration > 0 AND trip_duration < 6000 GROUP BY 1"
)

DISTINCT_DURATIONS_SQL = f"""
SELECT count(*) AS distinct_all, count(*) FILTER (WHERE trip_duration > 90 AND trip_duration < 6000) AS distinct_90_6000
FROM (SELECT DISTINCT trip_duration FROM {_T})
"""

MEAN_DURATION_BY_VENDOR_SQL = (
    f"SELECT vendor_id, count(*) AS trips, avg(trip_duration) AS mean_duration FROM {_T} GROUP BY vendor_id"
)

MEAN_DURATION_OVERALL_SQL = f"""
SELECT count(trip_duration) AS rows_with_duration, avg(trip_duration) AS mean_seconds,
       avg(round(trip_duration / 60.0, 0)) AS mean_minutes
FROM {_T}
"""

DUPLICATE_TRIP_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag,
       trip_duration)) AS versions
FROM trip_records GROUP BY id HAVING count(*) >= 2
"""

LATE_REQUESTS_SQL = """
WITH r AS (
  SELECT received_at,
         CASE WHEN regexp_full_match(regexp_replace(pickup_datetime, '^\\s+|\\s+$', '', 'g'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(regexp_replace(pickup_datetime, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')
         END AS pickup
  FROM trip_requests)
SELECT CAST(pickup AS DATE) AS pickup_date, count(*) AS requests,
       count(*) FILTER (WHERE CAST(received_at AS TIMESTAMP) > pickup + INTERVAL 60 MINUTE) AS late,
       count(*) FILTER (WHERE CAST(received_at AS TIMESTAMP) < pickup) AS early
FROM r GROUP BY 1
"""
