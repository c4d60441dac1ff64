"""Completed trips laid out by place, so that a map window reads few of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.plans.trips import TYPED_TRIPS_SQL, type_trips, with_cells
from tripflow.session import job_dir

# Cells that order the trips (about 150 m wide), the least number of areas, and the trips an area holds beyond that number.
ORDER_LEVEL = 16
MIN_AREAS, TRIPS_PER_AREA = 64, 1_000_000
# Latitudes and longitudes of the part of the city that the dispatch map opens with.
WINDOW = (47.60, 47.65, -122.36, -122.30)


def write_map_table(trips: DataFrame, path: str) -> None:
    """Writes typed trips to ``path`` by pickup cell, and next to them the bounds of each folder's points.

    Neighbouring cells have neighbouring tokens. Each folder holds one range of
    them with about as many trips as any other, so busy places have small areas,
    remote places share one, and scattered points add no folders. Trips without
    a valid pickup point come first.
    """
    areas = max(MIN_AREAS, -(-trips.count() // TRIPS_PER_AREA))
    fine = with_cells(trips, "pickup_lat", "pickup_lon", {"fine": ORDER_LEVEL})
    placed = fine.repartitionByRange(areas, "fine", F.xxhash64("id")).withColumn(
        "area", F.spark_partition_id().cast("string"))
    ordered = placed.sortWithinPartitions("area", "fine")
    ordered.drop("fine").write.mode("overwrite").partitionBy("area").parquet(f"{path}/trips")
    written = trips.sparkSession.read.schema(ordered.drop("fine").schema).parquet(f"{path}/trips")
    ends = [f(c).alias(f"{name}_{c}") for c in ("pickup_lat", "pickup_lon") for name, f in (("min", F.min), ("max", F.max))]
    written.groupBy("area").agg(*ends).coalesce(1).write.mode("overwrite").parquet(f"{path}/bounds")


def read_window(spark: SparkSession, path: str, schema, window: tuple[float, float, float, float]) -> DataFrame:
    """Trips (columns of ``schema``) picked up between two latitudes and two longitudes, borders included.

    Only folders whose bounds meet the window are read, and in their files only
    row groups with such points.
    """
    south, north, west, east = window
    bounds = spark.read.parquet(f"{path}/bounds").where(
        (F.col("min_pickup_lat") <= north) & (F.col("max_pickup_lat") >= south)
        & (F.col("min_pickup_lon") <= east) & (F.col("max_pickup_lon") >= west))
    areas = [r.area for r in bounds.select("area").collect()]  # folders, not trips
    trips = spark.read.schema(T.StructType([*schema, T.StructField("area", T.StringType())])).parquet(f"{path}/trips")
    inside = F.col("pickup_lat").between(south, north) & F.col("pickup_lon").between(west, east)
    return trips.where(F.col("area").isin(areas) & inside).drop("area")


def trips_in_map_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed trips picked up in the map's opening window, read from a table laid out by pickup cell."""
    trips = type_trips(spark, tables_dir)
    path = job_dir(spark, tables_dir, "map_table")
    write_map_table(trips, path)
    return read_window(spark, path, trips.schema, WINDOW)


# DuckDB statement of the trips in the window.
TRIPS_IN_WINDOW_SQL = f"""
SELECT * FROM ({TYPED_TRIPS_SQL})
WHERE pickup_lat BETWEEN {WINDOW[0]} AND {WINDOW[1]} AND pickup_lon BETWEEN {WINDOW[2]} AND {WINDOW[3]}
"""
