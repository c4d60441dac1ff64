"""Free taxis, busy points, frequent routes and the flow between cells, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from tripflow.plans import nearby, routes


def test_last_dropoff_is_the_latest_before_the_pickup(spark):
    rng = np.random.default_rng(3)
    start = dt.datetime(2024, 1, 1, 22)

    def moment():  # few moments on few days, so that many are equal and some days are empty
        return start + dt.timedelta(days=int(rng.choice([0, 1, 5])), minutes=int(rng.integers(0, 240)) // 7 * 7)

    def cell():
        return None if rng.random() < 0.1 else str(rng.choice(["a", "b", "hot", "hot"]))

    dropoffs = [(cell(), moment() if rng.random() < 0.95 else None, f"id{rng.integers(0, 50)}") for _ in range(300)]
    requests = [(f"r{i // 2}", cell(), moment() if rng.random() < 0.95 else None) for i in range(200)] + [("r", "new", start)]
    found = nearby.with_last_dropoff(
        spark.createDataFrame(requests, "id string, cell string, at timestamp"),
        spark.createDataFrame(dropoffs, "cell string, at timestamp, trip_id string")).collect()
    expected = []
    for name, where, at in requests:
        before = [(-(t - start).total_seconds(), i) for c, t, i in dropoffs if c == where and c and t and at and t < at]
        best = min(before) if before else None
        expected.append((name, where, at, best and start + dt.timedelta(seconds=-best[0]), best and best[1]))
    assert Counter(map(tuple, found)) == Counter(expected)


def test_points_within_reach_across_poles_and_date_line(spark):
    rng = np.random.default_rng(5)
    places = [(90, 0), (-90, 50), (0, 180), (47.6, -122.3), (35.26, 45)]
    centres = [(f"c{i}", float(lat), float(lon)) for i, (lat, lon) in enumerate(places)]
    points = []
    for i in range(600):
        lat, lon = places[i % 5]
        lat = lat + rng.normal(0, 0.005)
        lon = lon + rng.normal(0, 0.005) / max(math.cos(math.radians(lat)), 1e-3)
        lat = 180 - lat if lat > 90 else -180 - lat if lat < -90 else lat
        points.append((f"p{i}", float(lat), float((lon + 180) % 360 - 180)))

    def km(a, b):
        (la, lo), (lb, lp) = (tuple(map(math.radians, p[1:])) for p in (a, b))
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6373.0 * math.asin(math.sqrt(h))

    found = nearby.points_near(spark.createDataFrame(centres, "cell string, lat double, lon double"),
                               spark.createDataFrame(points, "id string, lat double, lon double"), 0.5).collect()
    expected = {(c[0], p[0]) for c in centres for p in points if km(c, p) <= 0.5}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


def test_requests_near_busy_points(spark, odd_dir):
    rows = nearby.requests_near_busy_points(spark, odd_dir).collect()
    assert rows and all(r.trips > 0 and r.requests >= 0 for r in rows) and any(r.requests for r in rows)
    assert len({r.pickup_cell_14 for r in rows}) == len(rows)


def test_frequent_routes_are_those_of_an_exact_count(spark, sf001):
    trips = routes._between_cells(spark, sf001, 12).where("pickup_datetime IS NOT NULL").collect()
    exact = Counter()
    for trip in trips:
        day = trip.pickup_datetime.date()
        exact.update([("day", day, trip.start, trip.end), ("month", day.replace(day=1), trip.start, trip.end)])
    listed = {}
    for r in routes.frequent_routes(spark, sf001).collect():
        assert r.trips == exact.get((r.period, r.period_start, r.pickup_cell_12, r.dropoff_cell_12))
        listed.setdefault((r.period, r.period_start), []).append((r["rank"], -r.trips))
    for period, ranks in listed.items():
        counts = sorted((-n for (*key, _, _), n in exact.items() if tuple(key) == period))[:10]
        assert sorted(ranks) == list(enumerate(counts, 1))
    assert len(listed) == len({key[:2] for key in exact})


@pytest.mark.parametrize("copies", [1, 2])
def test_importance_is_the_long_run_share(spark, copies):
    rng = np.random.default_rng(2)
    trips = [(f"c{a}", f"c{b}") for a, b in zip(rng.integers(0, 12, 90), rng.integers(3, 30, 90) % 20, strict=True)]
    cells = sorted({c for trip in trips for c in trip})
    index, n = {c: i for i, c in enumerate(cells)}, len(cells)
    moves = np.zeros((n, n))
    for a, b in trips:
        moves[index[a], index[b]] += 1
    pickups = moves.sum(axis=1)
    steps = np.full((n, n), 1 / n)
    steps[pickups > 0] = 0.85 * moves[pickups > 0] / pickups[pickups > 0, None] + 0.15 / n
    share = np.linalg.matrix_power(steps, 200)[0]
    found = routes.flow_importance(spark.createDataFrame(trips * copies, "start string, end string")).collect()
    assert len(found) == n and sum(r.importance for r in found) == pytest.approx(1)
    for r in found:
        assert r.importance == pytest.approx(share[index[r.cell]], rel=1e-3)
        assert r.pickups == copies * pickups[index[r.cell]]


def test_no_trips_no_importance(spark):
    assert routes.flow_importance(spark.createDataFrame([], "start string, end string")).count() == 0
