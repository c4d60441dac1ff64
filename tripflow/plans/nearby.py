"""Taxis and requests near each other in time and space."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import EARTH_RADIUS_KM, cell_centre, cell_token
from tripflow.operators.lookup import stored_lookup
from tripflow.plans.trips import typed_columns
from tripflow.session import use_utc
from tripflow.sources.readers import read_table

CELL_LEVEL = 14
# Distance within which a request counts as near a busy pickup point, in km.
NEAR_KM = 0.5


# ---------------------------------------------------------------------------
# The taxi that last became free


def with_last_dropoff(requests: DataFrame, dropoffs: DataFrame) -> DataFrame:
    """``requests`` (with ``cell`` and ``at``) and the latest of the ``dropoffs`` in their cell strictly before.

    ``dropoffs`` has ``cell``, ``at`` and ``trip_id``; of equal times the smallest id
    counts. Adds ``last_dropoff_at`` and ``last_trip_id``, NULL where there is none.

    Both are put in order of time and the latest dropoff is carried along, so no
    pairs are formed. That is done per cell and day, which splits a busy cell; what
    a day takes over from earlier ones comes in as its first event.
    """
    day = F.to_date("at")
    moments = dropoffs.where("cell IS NOT NULL AND at IS NOT NULL").groupBy("cell", "at").agg(
        F.min("trip_id").alias("trip_id"))
    free = moments.select("cell", day.alias("day"), "at", F.struct("at", "trip_id").alias("free"))
    free = stored_lookup(free, "free-taxis")
    placed = requests.where("cell IS NOT NULL AND at IS NOT NULL")
    days = free.groupBy("cell", "day").agg(F.max("free").alias("last")).unionByName(
        placed.select("cell", day.alias("day")).distinct(), allowMissingColumns=True)
    days = days.groupBy("cell", "day").agg(F.max("last").alias("last"))
    before = Window.partitionBy("cell").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # a row per day
    carried = days.select("cell", "day", F.col("day").cast("timestamp").alias("at"),
                          F.last("last", ignorenulls=True).over(before).alias("free"))
    row = F.struct(*requests.columns)
    # at one moment the day's heritage comes first and its own dropoffs after the requests
    events = carried.withColumn("turn", F.lit(0)).unionByName(free.withColumn("turn", F.lit(2))).withColumn(
        "row", F.lit(None).cast(requests.select(row.alias("r")).schema["r"].dataType))
    events = events.unionByName(placed.select("cell", day.alias("day"), "at", F.lit(1).alias("turn"), row.alias("row")),
                                allowMissingColumns=True)
    so_far = Window.partitionBy("cell", "day").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("free", F.last("free", ignorenulls=True).over(so_far)).where("turn = 1").select(
        "row.*", F.col("free.at").alias("last_dropoff_at"), F.col("free.trip_id").alias("last_trip_id"))
    return found.unionByName(requests.where("cell IS NULL OR at IS NULL"), allowMissingColumns=True)


def last_dropoff_before_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested trip, the taxi that last became free in its pickup cell and for how long it was."""
    use_utc(spark)
    trips, requests = (read_table(spark, tables_dir, t) for t in ("trip_records", "trip_requests"))
    ends, starts = typed_columns(trips), typed_columns(requests)
    dropoffs = trips.select(cell_token(ends["dropoff_lat"], ends["dropoff_lon"], CELL_LEVEL).alias("cell"),
                            ends["dropoff_datetime"].alias("at"), F.col("id").alias("trip_id"))
    pickups = requests.select("id", cell_token(starts["pickup_lat"], starts["pickup_lon"], CELL_LEVEL).alias("cell"),
                              starts["pickup_datetime"].alias("at"))
    return with_last_dropoff(pickups, dropoffs).select(
        "id", F.col("cell").alias(f"pickup_cell_{CELL_LEVEL}"), F.col("at").alias("pickup_datetime"), "last_trip_id",
        "last_dropoff_at", (F.unix_seconds("at") - F.unix_seconds("last_dropoff_at")).alias("free_sec"))


# ---------------------------------------------------------------------------
# Requests near busy points


def _position(lat: Column, lon: Column) -> list[Column]:
    """The point (in degrees) on a sphere of radius 1."""
    lat, lon = F.radians(lat), F.radians(lon)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def points_near(centres: DataFrame, points: DataFrame, km: float) -> DataFrame:
    """All pairs of a ``cell`` of ``centres`` and an ``id`` of ``points`` (both with ``lat, lon``) within ``km``.

    Space is cut into cubes as wide as the distance. A point lies in one, and
    whatever is near a centre lies in the centre's cube or one that touches it, also across
    the poles and the 180th meridian. So both meet in a join on the cube.
    """
    angle = km / EARTH_RADIUS_KM
    axes = ("x", "y", "z")

    def placed(df: DataFrame, name: str, around: int) -> DataFrame:
        at = df.select(name, *[p.alias(a) for p, a in zip(_position(F.col("lat"), F.col("lon")), axes, strict=True)])
        for a in axes:
            own = F.floor(F.col(a) / angle)
            at = at.withColumn(f"cube_{a}", F.explode(F.sequence(own - around, own + around)))
        return at

    cubes = [f"cube_{a}" for a in axes]
    near, far = placed(centres, "cell", 1).alias("c"), placed(points, "id", 0).alias("p")
    chord = sum((F.col(f"c.{a}") - F.col(f"p.{a}")) ** 2 for a in axes)
    return near.join(far, cubes).where(chord <= (2 * math.sin(angle / 2)) ** 2).select("c.cell", "p.id")


def requests_near_busy_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each cell with more pickups than the mean, its trips and the requests within 500 m of its centre."""
    use_utc(spark)

    def pickups(table: str) -> DataFrame:
        raw = read_table(spark, tables_dir, table)
        typed = typed_columns(raw)
        lat, lon = typed["pickup_lat"], typed["pickup_lon"]
        return raw.select("id", lat.alias("lat"), lon.alias("lon"), cell_token(lat, lon, CELL_LEVEL).alias("cell"))

    trips = stored_lookup(pickups("trip_records").where("cell IS NOT NULL").groupBy("cell").agg(
        F.count(F.lit(1)).alias("trips")), "pickups-per-cell")
    mean = trips.agg(F.avg("trips").alias("mean"))
    busy = trips.crossJoin(mean).where("trips > mean").select("cell", "trips", cell_centre("cell").alias("centre"))
    busy = stored_lookup(busy.select("cell", "trips", "centre.*"), "busy-cells")
    sent = pickups("trip_requests").where("cell IS NOT NULL").select("id", "lat", "lon").distinct()
    requests = points_near(busy, sent, NEAR_KM).distinct().groupBy("cell").agg(F.count(F.lit(1)).alias("requests"))
    return busy.join(requests, "cell", "left").select(
        F.col("cell").alias(f"pickup_cell_{CELL_LEVEL}"), "trips",
        F.coalesce("requests", F.lit(0).cast("bigint")).alias("requests"))
