"""The map table against a plain filter of the typed trips."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tripflow.plans import map_table
from tripflow.plans.trips import type_trips


@pytest.mark.parametrize("tables", ["odd_dir", "sf001"])
def test_window_holds_the_trips_in_it(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_matches(map_table.trips_in_map_window(spark, folder), folder, map_table.TRIPS_IN_WINDOW_SQL)


def test_any_window_reads_its_own_folders_only(spark, sf001, tmp_path):
    trips = type_trips(spark, sf001)
    map_table.write_map_table(trips, str(tmp_path))
    folders = len(list((tmp_path / "trips").glob("area=*")))
    for window in ((47.6, 47.61, -122.31, -122.3), (-90, 1000, -1000, 1000), (10, 9, 0, 0)):
        found = map_table.read_window(spark, str(tmp_path), trips.schema, window)
        south, north, west, east = window
        expected = trips.where(f"pickup_lat BETWEEN {south} AND {north} AND pickup_lon BETWEEN {west} AND {east}")
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
        read = {name.split("area=")[1].split("/")[0] for name in found.select("_metadata.file_path").distinct().toPandas()["file_path"]}
        assert len(read) <= folders and (window[0] != 47.6 or len(read) < folders / 2)


def test_scattered_points_add_no_folders(spark, sf001, tmp_path):
    # made-up pickups all over the world, each in a place of its own
    row = type_trips(spark, sf001).limit(1).drop("pickup_lat", "pickup_lon")
    points = spark.range(1500).selectExpr("id % 50 * 3.0 - 75 AS pickup_lat", "id div 50 * 11.0 - 170 AS pickup_lon")
    map_table.write_map_table(row.crossJoin(points), str(tmp_path))
    assert 1 < len(list((tmp_path / "trips").glob("area=*"))) <= map_table.MIN_AREAS
    assert spark.read.parquet(str(tmp_path / "trips")).count() == 1500
