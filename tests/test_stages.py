"""Table stages one by one, on small made-up inputs with their edge cases."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.utils import AnalysisException

from tripflow.operators.columns import CastColumns, DropColumns, RenameColumns, SelectColumns
from tripflow.operators.combine import GroupCount, Join, Union
from tripflow.operators.features import (
    AddMinutes,
    DurationUnits,
    RequestCount,
    RequestCounts,
    SlotOfHour,
    TimeFeatures,
)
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
from tripflow.plans.pipe import Branch, chain, has_column, has_columns

TS = dt.datetime


@pytest.fixture
def requests(spark):
    """Made-up trip requests: one sent twice, one without a time, one with padded text."""
    return spark.createDataFrame(
        [("id7", "2024-02-29 23:59:59", "2"), ("id7", "2024-02-29 23:59:59", "2"), ("id9", None, ""),
         ("id8", " 2024-03-01 00:00:00 ", "-1")],
        "id string, pickup_datetime string, passenger_count string")


def test_select_orders_columns_and_keeps_repeated_rows(requests):
    out = SelectColumns(["passenger_count", "id"]).transform(requests)
    assert sorted(tuple(r) for r in out.collect()) == [("", "id9"), ("-1", "id8"), ("2", "id7"), ("2", "id7")]
    with pytest.raises(ValueError):
        SelectColumns(["id", "dropoff_datetime"]).transform(requests)


def test_drop_skips_columns_that_are_not_there(requests):
    out = DropColumns(["store_and_fwd_flag", "pickup_datetime"]).transform(requests)
    assert out.columns == ["id", "passenger_count"] and out.count() == 4


def test_rename_follows_earlier_renames(requests):
    steps = [("pickup_datetime", "start"), ("start", "started_at"), ("trip_duration", "seconds")]
    out = RenameColumns(steps).transform(requests)
    assert out.columns == ["id", "started_at", "passenger_count"]
    assert out.where("started_at IS NULL").count() == 1


def test_drop_outliers_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [None, 89, 90, 91, 7199, 7200, 7201]], "d int")
    strict = [r.d for r in DropOutliers("d", 90, 7200).transform(df).collect()]
    closed = [r.d for r in DropOutliers("d", 90, 7200, inclusive=True).transform(df).collect()]
    upper = [r.d for r in DropOutliers("d", upper=90).transform(df).collect()]
    lower = [r.d for r in DropOutliers("d", lower=7200).transform(df).collect()]
    assert strict == [91, 7199] and closed == [90, 91, 7199, 7200] and upper == [89] and lower == [7201]
    with pytest.raises(ValueError):
        DropOutliers("d")
    with pytest.raises(ValueError):
        DropOutliers("d", 10, 5)


def test_drop_nulls_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (None, 2.0), (4, None), (5, 0.0)], "a int, b double")
    assert [r.a for r in DropNulls(["a", "b"]).transform(df).collect()] == [1, 5]


def test_filter_rows_treats_null_as_false(spark):
    df = spark.createDataFrame([(1, 10), (0, 10), (None, 10), (2, None), (3, -1)], "p int, d int")
    assert [r.p for r in FilterRows("p > 0 AND d > 0").transform(df).collect()] == [1]


def test_sample_is_seeded_and_near_ratio(spark):
    df = spark.range(100).withColumnRenamed("id", "value")
    a = sorted(r.value for r in SampleRows(0.5, seed=19).transform(df).collect())
    b = sorted(r.value for r in SampleRows(0.5, seed=19).transform(df).collect())
    assert a == b and 40 <= len(a) <= 60 and len(set(a)) == len(a)
    with pytest.raises(ValueError):
        SampleRows(1.5)


def test_group_count_counts_null_as_a_group(spark):
    df = spark.createDataFrame([("Alice", 20), ("Alice", 20), ("Alice", 33), ("Nina", 40), (None, None)],
                               "name string, age bigint")
    got = {(r.name, r.age): r.n for r in GroupCount(["name", "age"], "n").transform(df).collect()}
    assert got == {("Alice", 20): 2, ("Alice", 33): 1, ("Nina", 40): 1, (None, None): 1}


def test_distinct_and_keyed_dedup(spark):
    rows = [(1, TS(2017, 7, 9, 10), "London"), (1, TS(2017, 7, 9, 10), "London"), (2, TS(2017, 7, 9, 10), "London"),
            (3, None, None), (3, None, None)]
    df = spark.createDataFrame(rows, "id bigint, service_time timestamp, city string")
    assert DistinctRows().transform(df).count() == 3
    keyed = DedupByKey(["service_time", "city"]).transform(df).collect()
    assert len(keyed) == 2
    with pytest.raises(ValueError):
        DedupByKey([])


def test_sort_puts_nulls_first_and_spreads_ties(spark):
    df = spark.createDataFrame([(5,), (None,), (1,), (5,), (3,)], "d int")
    assert [r.d for r in SortRows(["d"]).transform(df).collect()] == [None, 1, 3, 5, 5]


@pytest.fixture
def trips_and_cities(spark):
    durations = spark.createDataFrame([(1, 100), (2, 200), (1, 300), (None, 50)],
                                      "trip_id bigint, trip_duration bigint")
    cities = spark.createDataFrame([(1, "London"), (2, "Paris"), (3, "Rome"), (None, "Nowhere")],
                                   "trip_id bigint, city string")
    return durations, cities


def test_join_kinds(trips_and_cities):
    durations, cities = trips_and_cities
    inner = Join(cities, ["trip_id"], "inner").transform(durations)
    assert inner.columns == ["trip_id", "trip_duration", "city"] and inner.count() == 3
    assert Join(cities, ["trip_id"], "left").transform(durations).count() == 4
    right = Join(cities, ["trip_id"], "right_outer").transform(durations)
    assert right.count() == 5 and sorted(r.trip_id for r in right.collect() if r.trip_id) == [1, 1, 2, 3]
    assert Join(cities, ["trip_id"], "full").transform(durations).count() == 6
    assert Join(cities, ["trip_id"], "left_semi").transform(durations).count() == 3
    anti = Join(durations, ["trip_id"], "left_anti").transform(cities)
    assert sorted(str(r.trip_id) for r in anti.collect()) == ["3", "None"]
    assert Join(cities, how="cross").transform(durations).count() == 16


def test_join_checks_its_settings(trips_and_cities):
    _, cities = trips_and_cities
    with pytest.raises(ValueError):
        Join(cities, ["trip_id"], "cross")
    with pytest.raises(ValueError):
        Join(cities, [], "inner")
    with pytest.raises(ValueError):
        Join(cities, ["trip_id"], "sideways")


def test_join_with_a_live_frame_refuses_to_save(trips_and_cities):
    _, cities = trips_and_cities
    with pytest.raises(ValueError):
        Join(cities, ["trip_id"]).write()


def test_join_reads_the_view_each_time(spark, trips_and_cities):
    durations, cities = trips_and_cities
    stage = Join("cities_now", ["trip_id"], "inner")
    cities.createOrReplaceTempView("cities_now")
    assert stage.transform(durations).count() == 3
    cities.where("trip_id = 2").createOrReplaceTempView("cities_now")
    assert stage.transform(durations).count() == 1
    spark.catalog.dropTempView("cities_now")


def test_union_stacks_by_place_under_the_first_names(spark):
    # made-up pickup and dropoff points; the second table names its columns the other way round
    pickups = spark.createDataFrame([(47.6, -122.3), (None, -122.1)], "lat double, lon double")
    dropoffs = spark.createDataFrame([(47.6, -122.3), (0.0, None)], "lon double, lat double")
    out = Union(dropoffs).transform(pickups)
    assert out.columns == ["lat", "lon"]
    assert sorted(map(str, map(tuple, out.collect()))) == [
        "(0.0, None)", "(47.6, -122.3)", "(47.6, -122.3)", "(None, -122.1)"]


def test_views_round_trip_and_drop(spark, requests):
    name = "requests_view_test"
    back = chain([SaveToView(name), ReadView(name)]).transform(requests)
    assert sorted(back.collect(), key=str) == sorted(requests.collect(), key=str)
    kept = DropView(name).transform(back)
    assert not spark.catalog.tableExists(name)
    assert kept.count() == requests.count()
    with pytest.raises(AnalysisException):
        spark.table(name)


def test_parquet_sink_returns_the_written_rows(spark):
    df = spark.createDataFrame([(1, "9105c87", "9105c85"), (2, "89c3", "89c3"), (3, None, "1")],
                               "id bigint, pickup_cell string, dropoff_cell string")
    path = tempfile.mkdtemp(prefix="sink-") + "/out"
    out = SaveToParquet(path).transform(df)
    assert sorted(out.collect()) == sorted(df.collect())
    assert "FileScan parquet" in out._jdf.queryExecution().executedPlan().toString()
    again = SaveToParquet(path).transform(df.limit(1))
    assert again.count() == 1


def test_preview_prints_and_passes_on(spark, capsys):
    # a made-up long value, to show nothing is cut
    df = spark.createDataFrame([("x" * 50,)], "v string")
    out = Preview(5, truncate=False).transform(df)
    assert out is df and "x" * 50 in capsys.readouterr().out
    with pytest.raises(ValueError):
        Preview(-1)


def test_time_parts(spark):
    df = spark.createDataFrame([(TS(2017, 7, 9, 16, 45, 59),)], "value timestamp")
    out = TimeFeatures("value", ["date", "year", "month", "day_of_month", "day_of_week", "hour", "minute",
                                 "second"]).transform(df).first()
    assert (out.date, out.year, out.month, out.day_of_month, out.day_of_week, out.hour, out.minute, out.second) == (
        dt.date(2017, 7, 9), 2017, 7, 9, 1, 16, 45, 59)
    named = TimeFeatures("value", ["hour"], named_parts={"h": "hour"}).transform(df)
    assert named.columns == ["value", "h"]
    with pytest.raises(ValueError):
        TimeFeatures("value", ["fortnight"])
    with pytest.raises(ValueError):
        TimeFeatures("value")


def test_add_minutes_drops_fractions_and_crosses_midnight(spark):
    df = spark.createDataFrame([(TS(2017, 7, 9, 0, 9, 23, 900000),), (TS(2024, 1, 1, 0, 5),), (None,)],
                               "value timestamp")
    got = [r.out for r in AddMinutes(-20, "value", "out").transform(df).collect()]
    assert got == [TS(2017, 7, 8, 23, 49, 23), TS(2023, 12, 31, 23, 45), None]


def test_slots_restart_every_hour(spark):
    df = spark.createDataFrame([(TS(2017, 7, 9, 12, m),) for m in (0, 10, 20, 40, 59)], "value timestamp")
    got = [r.slot for r in SlotOfHour(20, "value", "slot").transform(df).collect()]
    assert got == [0, 0, 1, 2, 2]
    got25 = [r.slot for r in SlotOfHour(25, "value", "slot").transform(df).collect()]
    assert got25 == [0, 0, 0, 1, 2]
    for bad in (0, 31, 45):
        with pytest.raises(ValueError):
            SlotOfHour(bad)


def test_duration_units_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(66,), (90,), (9000,), (29,), (None,)], "value int")
    minutes = [r.minute for r in DurationUnits("minute", "value").transform(df).collect()]
    hours = [r.h for r in DurationUnits("hour", "value", "h").transform(df).collect()]
    assert minutes == [1.0, 2.0, 150.0, 0.0, None] and hours == [0.0, 0.0, 3.0, 0.0, None]
    text = spark.createDataFrame([(" 66.5 ",), ("NA",)], "value string")
    assert [r.m for r in DurationUnits("minute", "value", "m").transform(text).collect()] == [1.0, None]


def test_request_count_per_cell_and_slot(spark):
    rows = [(1, TS(2017, 7, 9, 16, 45, 59), "ba64c31"), (2, TS(2017, 7, 9, 16, 50, 59), "ba64c31"),
            (3, TS(2017, 7, 9, 16, 50, 59), "ba64c32"), (4, None, "ba64c31"), (5, TS(2017, 7, 9, 16, 41), None),
            (6, TS(2017, 7, 9, 17, 1), "ba64c31")]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp, cell_id string")
    out = RequestCount(20, "cell_id", "timestamp", "n").transform(df)
    assert out.columns == ["id", "timestamp", "cell_id", "n"]
    assert {r.id: r.n for r in out.collect()} == {1: 2, 2: 2, 3: 1, 4: None, 5: None, 6: 1}


def test_request_counts_for_two_cells_match_single_counts(spark):
    rows = [(1, TS(2024, 1, 1, 10, 1), "a", "x"), (2, TS(2024, 1, 1, 10, 14), "a", "y"),
            (3, TS(2024, 1, 1, 10, 15), "a", "x"), (4, TS(2024, 1, 1, 10, 2), None, "x"),
            (5, None, "a", "x"), (6, TS(2024, 1, 1, 10, 3), "b", None)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp, p string, d string")
    both = RequestCounts(15, [("p", "np"), ("d", "nd")], "ts").transform(df)
    assert both.columns == ["id", "ts", "p", "d", "np", "nd"]
    one = RequestCount(15, "d", "ts", "nd").transform(RequestCount(15, "p", "ts", "np").transform(df))
    assert sorted(both.collect()) == sorted(one.collect())
    assert {r.id: (r.np, r.nd) for r in both.collect()} == {
        1: (2, 2), 2: (2, 1), 3: (1, 1), 4: (None, 2), 5: (None, None), 6: (1, None)}
    with pytest.raises(ValueError):
        RequestCounts(15, [], "ts")


def test_branches(spark):
    df = spark.createDataFrame([(1, "Bob", 24)], "id bigint, name string, age bigint")
    keep_id, keep_name = [SelectColumns(["id"])], [SelectColumns(["name"])]
    assert Branch(True, keep_id, keep_name).transform(df).columns == ["id"]
    assert Branch(False, keep_id, keep_name).transform(df).columns == ["name"]
    assert Branch(has_column("name"), keep_id).transform(df).columns == ["id"]
    assert Branch(has_column("Name"), keep_id).transform(df).columns == ["id", "name", "age"]
    assert Branch(has_columns(["id", "age"]), keep_id).transform(df).columns == ["id"]
    assert Branch(has_columns(["id", "x"], "any"), keep_id).transform(df).columns == ["id"]
    assert Branch(lambda d: d.columns[0] == "id", keep_id).transform(df).columns == ["id"]
    with pytest.raises(ValueError):
        Branch("yes", keep_id)
    with pytest.raises(ValueError):
        Branch(lambda d: 1, keep_id).transform(df)


def test_stage_lists_save_load_and_nest(spark):
    df = spark.createDataFrame([("1", " 2 ", "a")], "a string, b string, c string")
    flat = chain([SelectColumns(["a", "b"]), RenameColumns({"a": "x"}), CastColumns({"x": "int", "b": "int"}),
                  Branch(has_column("x"), [DropColumns(["b"])])])
    nested = chain([chain([SelectColumns(["a", "b"]), RenameColumns({"a": "x"})]),
                    chain([CastColumns({"x": "int", "b": "int"}), Branch(has_column("x"), [DropColumns(["b"])])])])
    path = tempfile.mkdtemp(prefix="stages-") + "/model"
    flat.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    expected = flat.transform(df).collect()
    assert expected == [(1,)]
    assert nested.transform(df).collect() == expected
    assert loaded.transform(df).collect() == expected
    assert chain([]).transform(df).collect() == df.collect()
    with pytest.raises(ValueError):
        Branch(lambda d: True, [DropColumns(["b"])]).write()


def test_every_saveable_stage_round_trips(spark):
    from tripflow.operators.geo import CellDistance, CellToken, CellTokens

    # made-up rows covering the columns the stages below use
    df = spark.createDataFrame(
        [(1, TS(2024, 1, 1, 10, 7, 30), 47.6, -122.3, 47.61, -122.31, "600"),
         (2, TS(2024, 1, 1, 10, 9, 0), 47.6, -122.3, 47.7, -122.2, " 90 "),
         (2, None, None, -122.3, 47.7, -122.2, "NA")],
        "id bigint, ts timestamp, lat double, lon double, lat2 double, lon2 double, secs string")
    spark.createDataFrame([(1, "one"), (2, "two")], "id bigint, name string").createOrReplaceTempView("names_view")
    stages = chain([
        CastColumns({"secs": "int"}), RenameColumns({"secs": "seconds"}),
        TimeFeatures("ts", ["hour", "minute"]), AddMinutes(-15, "ts", "early"), SlotOfHour(15, "ts", "slot"),
        DurationUnits("minute", "seconds", "minutes"),
        CellToken(14, "lat", "lon", "c14"), CellTokens([(6, "lat", "lon", "c6"), (6, "lat2", "lon2", "d6")]),
        CellDistance("c14", "c6", "km"), RequestCount(15, "c6", "ts", "n"),
        RequestCounts(15, [("c6", "n6"), ("d6", "m6")], "ts"),
        Join("names_view", ["id"], "left"), DropOutliers("seconds", lower=0), DropNulls(["id"]),
        FilterRows("id > 0"), SortRows(["id"]), DistinctRows(), DedupByKey(["id", "ts"]), SampleRows(1.0, seed=3),
        GroupCount(["id", "name"], "rows"), Branch(has_column("rows"), [SelectColumns(["id", "rows"])]),
        Preview(1), DropColumns(["nothing"]),
    ])
    path = tempfile.mkdtemp(prefix="stages-") + "/all"
    stages.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    assert sorted(loaded.transform(df).collect()) == sorted(stages.transform(df).collect())
    spark.catalog.dropTempView("names_view")


def test_command_line_finds_jobs_by_name():
    from tripflow.__main__ import find_job
    from tripflow.plans.profiles import trip_profile

    assert find_job("trip_profile") is trip_profile
    with pytest.raises(SystemExit):
        find_job("typed_trips")
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_demand_counts_attach_without_shuffling_the_rows(spark):
    rows = [(i, TS(2024, 1, 1, 10, i % 60), f"c{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp, cell string")
    out = RequestCount(15, "cell", "ts", "n").transform(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    found = sorted(out.collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:  # counts too large to broadcast are joined by a shuffle
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64b")
        big = RequestCount(15, "cell", "ts", "n").transform(df)
        assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()
        assert sorted(big.collect()) == found
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
