"""Jobs on the trip tables: DuckDB statements where SQL states the result, laws elsewhere."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duckdb_rows
from tripflow.functions.geo import parent_token
from tripflow.plans import outcomes, preparation, profiles, table_ops, trips
from tripflow.sources.readers import read_table

STATED = [
    (trips.type_trips, trips.TYPED_TRIPS_SQL),
    (trips.parse_pickup_date, trips.PICKUP_DATES_SQL),
    (trips.parse_pickup_timestamp, trips.PICKUP_TIMESTAMPS_SQL),
    (trips.rejected_trips, trips.REJECTED_TRIPS_SQL),
    (table_ops.select_columns, table_ops.SELECTED_FEED_SQL),
    (table_ops.drop_columns, table_ops.TRIPS_WITHOUT_UNUSED_SQL),
    (table_ops.rename_columns, table_ops.RENAMED_TRIPS_SQL),
    (table_ops.drop_outliers, table_ops.TRIPS_WITHIN_BOUNDS_SQL),
    (table_ops.drop_nulls, table_ops.COMPLETE_TRIPS_SQL),
    (table_ops.filter_rows, table_ops.TRIPS_WITH_PASSENGERS_SQL),
    (table_ops.distinct_rows, table_ops.DISTINCT_TRIPS_SQL),
    (table_ops.sort_rows, table_ops.TYPED_TRIPS_ORDERED_SQL),
    (table_ops.group_count, table_ops.TRIPS_PER_VENDOR_PASSENGERS_SQL),
    (table_ops.parquet_roundtrip, table_ops.TYPED_TRIPS_ROUNDTRIP_SQL),
    (table_ops.view_roundtrip, table_ops.TYPED_TRIPS_ROUNDTRIP_SQL),
    (table_ops.stage_chain, table_ops.FEED_STAGES_SQL),
    (table_ops.branch_on_flag, table_ops.TRAIN_BRANCH_SQL),
    (table_ops.join_inner, table_ops.REQUESTS_WITH_OUTCOMES_SQL),
    (table_ops.join_left, table_ops.REQUESTS_LEFT_OUTCOMES_SQL),
    (table_ops.join_right, table_ops.REQUESTS_RIGHT_OUTCOMES_SQL),
    (table_ops.join_full, table_ops.REQUESTS_FULL_OUTCOMES_SQL),
    (table_ops.join_semi, table_ops.REQUESTS_SEMI_OUTCOMES_SQL),
    (table_ops.join_anti, table_ops.REQUESTS_ANTI_OUTCOMES_SQL),
    (table_ops.join_cross, table_ops.CANDIDATES_BY_VENDOR_SQL),
    (table_ops.union_all, table_ops.STACKED_POINTS_SQL),
    (table_ops.time_features, table_ops.PICKUP_CALENDAR_SQL),
    (table_ops.add_minutes, table_ops.SHIFTED_PICKUPS_SQL),
    (table_ops.slot_of_hour, table_ops.PICKUP_SLOTS_SQL),
    (table_ops.duration_units, table_ops.DURATION_UNITS_SQL),
    (profiles.trip_profile, profiles.TRIP_PROFILE_SQL),
    (profiles.trips_by_month, profiles.TRIPS_BY_MONTH_SQL),
    (profiles.trips_by_hour, profiles.TRIPS_BY_HOUR_SQL),
    (profiles.duration_histogram, profiles.DURATION_HISTOGRAM_SQL),
    (profiles.distinct_durations, profiles.DISTINCT_DURATIONS_SQL),
    (profiles.mean_duration_by_vendor, profiles.MEAN_DURATION_BY_VENDOR_SQL),
    (profiles.mean_duration_overall, profiles.MEAN_DURATION_OVERALL_SQL),
    (profiles.duplicate_trip_ids, profiles.DUPLICATE_TRIP_IDS_SQL),
    (profiles.late_requests, profiles.LATE_REQUESTS_SQL),
    (outcomes.latest_outcomes, outcomes.LATEST_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", STATED, ids=[j.__name__ for j, _ in STATED])
def test_job_matches_its_statement_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_clean_trips_rows_match_and_cells_are_the_pickups(spark, odd_dir):
    clean = trips.clean_trips(spark, odd_dir)
    assert_matches(clean.drop("cell_l12", "cell_l18"), odd_dir, trips.CLEAN_TRIPS_NO_CELLS_SQL)
    out_of_range = (F.abs("pickup_lat") > 90) | (F.abs("pickup_lon") > 180)
    laws = clean.select(
        F.count_if(F.col("cell_l12").isNull() != out_of_range).alias("null_cells"),
        F.count_if(F.col("cell_l18").isNotNull() & (parent_token("cell_l18", 12) != F.col("cell_l12"))).alias("bad"),
    ).first()
    assert laws.null_cells == 0 and laws.bad == 0


def test_clean_and_rejected_partition_the_trips(spark, odd_dir):
    kept = Counter(r.id for r in trips.clean_trips(spark, odd_dir).select("id").collect())
    dropped = Counter(r.id for r in trips.rejected_trips(spark, odd_dir).select("id").collect())
    _, raw = duckdb_rows(odd_dir, "SELECT id FROM trip_records")
    assert kept + dropped == Counter(r[0] for r in raw)


def test_sort_order(spark, sf001):
    values = [r.trip_duration for r in table_ops.sort_rows(spark, sf001).select("trip_duration").collect()]
    nulls = sum(v is None for v in values)
    assert all(v is None for v in values[:nulls]) and values[nulls:] == sorted(values[nulls:])


def test_trips_by_hour_order(spark, odd_dir):
    hours = [r.hour for r in profiles.trips_by_hour(spark, odd_dir).collect()]
    assert hours[0] is None and hours[1:] == sorted(hours[1:])


def test_duplicate_ids_show_copies(spark, odd_dir):
    rows = profiles.duplicate_trip_ids(spark, odd_dir).collect()
    assert rows and all(r.rows >= 2 and 1 <= r.versions <= r.rows for r in rows)


def test_dedup_keeps_one_whole_row_per_id(spark, odd_dir):
    out = table_ops.dedup_by_key(spark, odd_dir)
    _, raw = duckdb_rows(odd_dir, "SELECT * FROM trip_records")
    raw_rows = set(raw)
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len({r[0] for r in raw}) == len({r[0] for r in got})
    assert all(r in raw_rows for r in got)


def test_sample_bound(spark, sf001):
    n = spark.read.parquet(os.path.join(sf001, "trip_records.parquet")).count()
    k = table_ops.sample_rows(spark, sf001).count()
    assert abs(k - n / 2) <= 3 * math.sqrt(n) + 1
    assert table_ops.sample_rows(spark, sf001).count() == k


def test_branch_on_schema_replaces_the_label_only_when_present(spark, sf0001):
    out = table_ops.branch_on_schema(spark, sf0001)
    assert out.columns == ["id", "passenger_count", "pickup_datetime", "pickup_cell_6", "dropoff_cell_6", "distance",
                           "duration_min"]
    predict = preparation.prepare_inputs(spark, sf0001, "predict")
    same = table_ops.label_in_minutes().transform(predict)
    assert same.columns == predict.columns and same.count() == predict.count()


def test_flag_branch_rejects_non_booleans(spark, sf0001):
    with pytest.raises(ValueError):
        table_ops.branch_on_flag(spark, sf0001, train="yes")
    assert table_ops.branch_on_flag(spark, sf0001, train=False).columns == ["id", "pickup_datetime"]


def test_semi_and_anti_split_the_requests(spark, odd_dir):
    semi = table_ops.join_semi(spark, odd_dir).count()
    anti = table_ops.join_anti(spark, odd_dir).count()
    assert semi + anti == spark.read.parquet(os.path.join(odd_dir, "trip_requests.parquet")).count()


def test_cell_counts_per_level_add_up(spark, sf001):
    counts = profiles.pickup_counts_by_level(spark, sf001)
    per_level = {r.level: r.total for r in counts.groupBy("level").agg(F.sum("trips").alias("total")).collect()}
    assert len(set(per_level.values())) == 1 and sorted(per_level) == [6, 12, 14, 18]
    fine = counts.where("level = 14").select(parent_token("cell", 6).alias("cell"), "trips")
    rolled = {r.cell: r.t for r in fine.groupBy("cell").agg(F.sum("trips").alias("t")).collect()}
    coarse = {r.cell: r.trips for r in counts.where("level = 6").collect()}
    assert rolled == coarse


def test_demand_by_slot_equals_request_count_law(spark, sf001):
    demand = profiles.pickup_demand_by_slot(spark, sf001)
    total = demand.agg(F.sum("trips")).first()[0]
    typed = trips.typed_trips(spark.read.parquet(os.path.join(sf001, "trip_records.parquet")))
    tagged = trips.with_cells(typed, "pickup_lat", "pickup_lon", {"c": 6})
    assert total == tagged.where("c IS NOT NULL AND pickup_datetime IS NOT NULL").count()
    assert demand.where("minute(slot_start) % 15 != 0 OR second(slot_start) != 0").count() == 0


def test_busiest_cells_rank_and_ties(spark, sf001):
    rows = profiles.busiest_pickup_cells(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
    keys = [(-r.trips, r.pickup_cell_14) for r in rows]
    assert keys == sorted(keys)


def test_quantiles_are_input_values_within_rank_error(spark, sf001):
    est = {r.quantile: r.trip_duration for r in profiles.approx_duration_quantiles(spark, sf001).collect()}
    typed = trips.typed_trips(spark.read.parquet(os.path.join(sf001, "trip_records.parquet")))
    values = sorted(r.trip_duration for r in trips.plausible(typed).select("trip_duration").collect())
    n = len(values)
    for q, v in est.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and any(abs(rk - n * q) <= 0.01 * n for rk in ranks)


def test_distinct_cell_estimates(spark, sf001):
    est = {r.pickup_date: r.cells for r in profiles.approx_distinct_cells(spark, sf001).collect()}
    typed = trips.typed_trips(spark.read.parquet(os.path.join(sf001, "trip_records.parquet")))
    tagged = trips.with_cells(typed, "pickup_lat", "pickup_lon", {"c": 14}).where(
        "c IS NOT NULL AND pickup_datetime IS NOT NULL")
    exact = {r.d: r.n for r in tagged.groupBy(F.to_date("pickup_datetime").alias("d")).agg(
        F.countDistinct("c").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


def test_route_stats(spark, sf001):
    rows = profiles.route_duration_stats(spark, sf001).collect()
    assert rows and all(90 < r.min_duration <= r.mean_duration <= r.max_duration < 7200 for r in rows)


def test_late_request_profile_counts_every_request(spark, odd_dir):
    total = profiles.late_requests(spark, odd_dir).agg(F.sum("requests")).first()[0]
    assert total == spark.read.parquet(os.path.join(odd_dir, "trip_requests.parquet")).count()


def test_distance_matrix_is_distinct_and_matches_direct_distance(spark, sf001):
    matrix = preparation.distance_matrix(spark, sf001)
    assert matrix.count() == matrix.select("pickup_cell_14", "dropoff_cell_14").distinct().count()
    from tripflow.functions.geo import cell_distance

    check = matrix.where(F.col("distance").isNotNull()).select(
        "distance", cell_distance("pickup_cell_14", "dropoff_cell_14").alias("again"))
    assert check.where("distance != again").count() == 0
    assert matrix.where("(pickup_cell_14 IS NULL OR dropoff_cell_14 IS NULL) AND distance IS NOT NULL").count() == 0


def test_fine_matrix_is_unrounded(spark, sf0001):
    m = preparation.distance_matrix_fine(spark, sf0001)
    assert m.columns == ["pickup_cell", "dropoff_cell", "distance"]
    assert m.where("distance IS NOT NULL AND distance != round(distance, 2)").count() > 0


def test_inputs_keep_every_row_and_look_up_the_distance(spark, sf001):
    inputs = preparation.prepare_inputs(spark, sf001, "train")
    raw = spark.read.parquet(os.path.join(sf001, "trip_records.parquet"))
    assert inputs.count() == raw.count()
    assert inputs.columns == ["id", "passenger_count", "pickup_datetime", "duration_sec", "pickup_cell_6",
                              "dropoff_cell_6", "distance"]
    predict = preparation.prepare_inputs(spark, sf001, "predict")
    assert predict.count() == spark.read.parquet(os.path.join(sf001, "trip_requests.parquet")).count()


def test_features_demand_law(spark, sf001):
    inputs = preparation.prepare_inputs(spark, sf001, "train")
    feats = preparation.features_of(inputs)
    assert feats.count() == inputs.count()
    shifted = inputs.withColumn("t", F.timestamp_add("MINUTE", F.lit(-15), F.date_trunc("second", "pickup_datetime")))
    slot = F.concat_ws("|", F.to_date("t"), F.hour("t"), F.floor(F.minute("t") / 15))
    known = shifted.where("pickup_cell_6 IS NOT NULL AND t IS NOT NULL")
    brute = known.groupBy("pickup_cell_6", slot.alias("s")).count()
    keyed = shifted.withColumn("s", slot).join(brute, ["pickup_cell_6", "s"], "left").select("id", "count")
    mine = feats.select("id", "requests_pickup_cell")
    got = Counter((r.id, r.requests_pickup_cell) for r in mine.collect())
    want = Counter((r.id, r["count"]) for r in keyed.collect())
    assert got == want


def test_outcome_error_on_small_rows(spark):
    # made-up predictions and outcomes: a request sent again with other points, a NULL prediction, an unmatched id,
    # an unreadable duration and a corrected outcome
    preds = spark.createDataFrame(
        [("a", 1, 99.0), ("a", 2, 10.0), ("a", 3, None), ("b", 1, None), ("c", 1, 4.0), ("d", 1, 7.0)],
        "id string, precedence int, prediction double")
    rows = [("a", "2024-01-01 10:10:00", "600", "2024-01-01 11:00:00"),
            ("a", "2024-01-01 10:10:00", "630", "2024-01-01 12:00:00"),
            ("c", None, "NA", "2024-01-01 11:00:00"),
            ("d", None, "90", "2024-01-01 11:00:00"),
            ("e", None, "60", "2024-01-01 11:00:00")]
    raw = spark.createDataFrame(rows, "id string, dropoff_datetime string, trip_duration string, recorded_at string")
    raw = raw.withColumn("recorded_at", F.to_timestamp("recorded_at"))
    current = outcomes.typed_outcomes(outcomes.latest_raw(raw))
    got = outcomes.outcome_error(preds, current).first()
    # a: |round(630 / 60) - 10| = |11 - 10| = 1; d: |round(90 / 60) - 7| = |2 - 7| = 5
    assert (got.scored_requests, got.matched) == (3, 2) and got.mae == pytest.approx(3.0)


def test_first_received_row_counts_and_ties_go_to_the_greatest_text(spark):
    # made-up resent requests: a later one, two of the same moment, and one without its first field
    rows = [("x", "9", "c", 2), ("x", "1", "a", 1), ("x", "1", "b", 1), ("x", None, "z", 1)]
    raw = spark.createDataFrame(rows, "id string, vendor_id string, flag string, at int").select(
        "id", "vendor_id", "flag", F.timestamp_seconds("at").alias("received_at"))
    best = raw.select(F.max(F.struct(outcomes.precedence(raw).alias("p"), "flag"))["flag"]).first()[0]
    assert best == "b"


def test_current_outcome_ties_and_repeats(spark):
    # made-up recordings of one trip: same time, different texts, repeats and a NULL duration
    rows = [("x", "2024-01-01 10:00:00", "500", "2024-01-02 00:00:00"),
            ("x", "2024-01-01 10:05:00", "500", "2024-01-02 00:00:00"),
            ("x", "2024-01-01 10:00:00", None, "2024-01-02 00:00:00"),
            ("x", "2024-01-01 10:00:00", "400", "2024-01-01 00:00:00"),
            ("x", "2024-01-01 10:00:00", "500", "2024-01-02 00:00:00")]
    raw = spark.createDataFrame(rows, "id string, dropoff_datetime string, trip_duration string, recorded_at string")
    raw = raw.withColumn("recorded_at", F.to_timestamp("recorded_at"))
    once = outcomes.latest_raw(raw)
    twice = outcomes.latest_raw(once.unionByName(raw))
    assert once.collect() == twice.collect()
    row = outcomes.typed_outcomes(once).first()
    assert row.duration_sec == 500 and row.dropoff_datetime.minute == 5


def test_outcome_upsert_keeps_earlier_merges_and_repeats_cleanly(spark, odd_dir):
    first = sorted(outcomes.latest_outcomes(spark, odd_dir).collect())
    again = sorted(outcomes.latest_outcomes(spark, odd_dir).collect())
    assert first == again


def test_single_file_table_is_spread_and_a_folder_is_not(spark, tmp_path):
    rows = spark.range(300_000)
    rows.coalesce(1).write.parquet(str(tmp_path / "folder.parquet"))
    next((tmp_path / "folder.parquet").glob("*.parquet")).rename(tmp_path / "file.parquet")
    rows.write.parquet(str(tmp_path / "files.parquet"))
    found = read_table(spark, str(tmp_path), "file")
    assert found.rdd.getNumPartitions() > 1 and found.distinct().count() == 300_000
    assert "Exchange" not in read_table(spark, str(tmp_path), "files")._jdf.queryExecution().executedPlan().toString()


def test_sample_is_a_sub_multiset(spark, odd_dir):
    _, raw = duckdb_rows(odd_dir, "SELECT * FROM trip_records")
    sample = Counter(tuple(r) for r in table_ops.sample_rows(spark, odd_dir).collect())
    assert not sample - Counter(raw)


def test_sample_does_not_depend_on_the_scan_split(spark, sf001):
    whole = Counter(tuple(r) for r in table_ops.sample_rows(spark, sf001).collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
        assert Counter(tuple(r) for r in table_ops.sample_rows(spark, sf001).collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lookup_outlives_the_jobs_that_build_their_own(spark, sf0001):
    matrix = preparation.distance_matrix(spark, sf0001)
    pairs = matrix.count()
    inputs = preparation.prepare_predict_inputs(spark, sf0001)
    assert len(matrix.collect()) == pairs
    raw = spark.read.parquet(os.path.join(sf0001, "trip_requests.parquet"))
    direct = preparation.prepared_inputs(raw, None, "predict")
    assert Counter(tuple(r) for r in inputs.collect()) == Counter(tuple(r) for r in direct.collect())
