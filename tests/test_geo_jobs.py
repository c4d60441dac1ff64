"""Cell-based jobs checked against a brute-force, one-point-at-a-time computation in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tripflow.plans import preparation, profiles, table_ops, trips

FLIP = [1, 0, 0, 3]
IJ_TO_POS = [[0, 1, 3, 2], [0, 3, 1, 2], [2, 3, 1, 0], [2, 1, 3, 0]]
POS_TO_IJ = [[0, 1, 3, 2], [0, 2, 3, 1], [3, 2, 0, 1], [3, 1, 0, 2]]


def token(lat, lon, level):
    """S2 token of a point, straight from the definitions, or None for an invalid point."""
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon) or abs(lat) > 90 or abs(lon) > 180:
        return None
    la, lo = math.radians(lat), math.radians(lon)
    x, y, z = math.cos(lo) * math.cos(la), math.sin(lo) * math.cos(la), math.sin(la)
    a = [abs(x), abs(y), abs(z)]
    axis = (0 if a[0] > a[2] else 2) if a[0] > a[1] else (1 if a[1] > a[2] else 2)
    face = axis + (3 if (x, y, z)[axis] < 0 else 0)
    uv_of = {0: lambda: (y / x, z / x), 1: lambda: (-x / y, z / y), 2: lambda: (-x / z, -y / z),
             3: lambda: (z / x, y / x), 4: lambda: (z / y, -x / y), 5: lambda: (-y / z, -x / z)}
    u, v = uv_of[face]()

    def st(w):
        return 0.5 * math.sqrt(1 + 3 * w) if w >= 0 else 1 - 0.5 * math.sqrt(1 - 3 * w)

    i = min((1 << 30) - 1, max(0, math.floor(st(u) * (1 << 30))))
    j = min((1 << 30) - 1, max(0, math.floor(st(v) * (1 << 30))))
    n, o = face, face & 1
    for bit in range(29, 29 - level, -1):
        d = IJ_TO_POS[o][((i >> bit) & 1) * 2 + ((j >> bit) & 1)]
        n, o = n * 4 + d, o ^ FLIP[d]
    cell = ((2 * n + 1) << (60 - 2 * level)) & ((1 << 64) - 1)
    return format(cell, "016x").rstrip("0")


def centre(tok):
    cell = int(tok.ljust(16, "0"), 16)
    face = cell >> 61
    level = 30 - ((cell & -cell).bit_length() - 1) // 2
    i = j = 0
    o = face & 1
    for k in range(1, level + 1):
        d = (cell >> (61 - 2 * k)) & 3
        q = POS_TO_IJ[o][d]
        i, j, o = (i << 1) | (q >> 1), (j << 1) | (q & 1), o ^ FLIP[d]

    def uv(s):
        return (1 / 3) * (4 * s * s - 1) if s >= 0.5 else (1 / 3) * (1 - 4 * (1 - s) * (1 - s))

    u, v = uv((i + 0.5) / 2 ** level), uv((j + 0.5) / 2 ** level)
    x, y, z = {0: (1, u, v), 1: (-u, 1, v), 2: (-u, -v, 1), 3: (-1, -v, -u), 4: (v, -1, -u), 5: (v, u, -1)}[face]
    return math.atan2(z, math.hypot(x, y)), math.atan2(y, x)


def km(a, b):
    (la1, lo1), (la2, lo2) = centre(a), centre(b)
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6373.0 * math.asin(math.sqrt(min(1.0, h)))


def number(text):
    t = None if text is None else text.strip()
    if not t or any(c not in "0123456789.+-" for c in t):
        return None
    try:
        return float(t)
    except ValueError:
        return None


def integer(text):
    t = None if text is None else text.strip()
    if not t:
        return None
    body = t[1:] if t[0] in "+-" else t
    if not body.isdigit() or not body.isascii():
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def moment(text):
    t = None if text is None else text.strip()
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S") if t and len(t) == 19 and t[4] == "-" else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def raw_trips(sf001):
    return pq.read_table(os.path.join(sf001, "trip_records.parquet")).to_pylist()


@pytest.fixture(scope="module")
def raw_requests(sf001):
    return pq.read_table(os.path.join(sf001, "trip_requests.parquet")).to_pylist()


def ends(row, level):
    return (token(number(row["pickup_latitude"]), number(row["pickup_longitude"]), level),
            token(number(row["dropoff_latitude"]), number(row["dropoff_longitude"]), level))


def test_cell_tokens_of_trip_ends(spark, sf001, raw_trips):
    got = Counter(tuple(r) for r in trips.cell_token(spark, sf001).collect())
    want = Counter((r["id"], *ends(r, 14)) for r in raw_trips)
    assert got == want


def test_levels_12_and_18(spark, sf001, raw_trips):
    got = Counter(tuple(r) for r in trips.add_cell_levels(spark, sf001).collect())
    want = Counter((r["id"], ends(r, 12)[0], ends(r, 18)[0]) for r in raw_trips)
    assert got == want


def test_request_distances(spark, sf001, raw_requests):
    got = {(r.id, r.pickup_cell_14, r.dropoff_cell_14): r.distance for r in trips.cell_distance(spark, sf001).collect()}
    for r in raw_requests:
        a, b = ends(r, 14)
        d = got[(r["id"], a, b)]
        if a is None or b is None:
            assert d is None
        else:
            assert d == pytest.approx(round(km(a, b), 2), abs=0.0101)


def test_pickup_counts_by_level(spark, sf001, raw_trips):
    got = {(r.level, r.cell): r.trips for r in profiles.pickup_counts_by_level(spark, sf001).collect()}
    want = Counter()
    for r in raw_trips:
        for level in (6, 12, 14, 18):
            t = ends(r, level)[0]
            if t is not None:
                want[(level, t)] += 1
    assert got == dict(want)


def test_busiest_cells(spark, sf001, raw_trips):
    counts = Counter(t for t in (ends(r, 14)[0] for r in raw_trips) if t is not None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r["rank"], r.pickup_cell_14, r.trips) for r in profiles.busiest_pickup_cells(spark, sf001).collect()]
    assert got == [(i + 1, c, n) for i, (c, n) in enumerate(top)]


def test_demand_by_slot(spark, sf001, raw_trips):
    want = Counter()
    for r in raw_trips:
        t, cell = moment(r["pickup_datetime"]), ends(r, 6)[0]
        if t is not None and cell is not None:
            want[(cell, t.replace(minute=t.minute // 15 * 15, second=0))] += 1
    got = {(r.pickup_cell_6, r.slot_start): r.trips for r in profiles.pickup_demand_by_slot(spark, sf001).collect()}
    assert got == dict(want)


def test_route_stats(spark, sf001, raw_trips):
    groups = defaultdict(list)
    for r in raw_trips:
        fields = [integer(r["vendor_id"]), moment(r["pickup_datetime"]), moment(r["dropoff_datetime"]),
                  integer(r["passenger_count"]), integer(r["trip_duration"])]
        coords = [number(r[c]) for c in ("pickup_longitude", "pickup_latitude", "dropoff_longitude",
                                         "dropoff_latitude")]
        if any(v is None for v in fields + coords) or fields[3] <= 0 or not 90 < fields[4] < 7200:
            continue
        a, b = ends(r, 6)
        if a is not None and b is not None:
            groups[(a, b)].append(fields[4])
    got = {(r.pickup_cell_6, r.dropoff_cell_6): (r.trips, r.mean_duration, r.min_duration, r.max_duration)
           for r in profiles.route_duration_stats(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        n, mean, lo, hi = got[key]
        assert (n, lo, hi) == (len(values), min(values), max(values)) and mean == pytest.approx(sum(values) / n)


def test_request_counts(spark, sf001, raw_requests):
    keyed = []
    for r in raw_requests:
        t, cell = moment(r["pickup_datetime"]), ends(r, 6)[0]
        keyed.append((r["id"], cell, t, None if t is None or cell is None else (cell, t.date(), t.hour,
                                                                                  t.minute // 15)))
    sizes = Counter(k for *_, k in keyed if k is not None)
    want = Counter((i, c, t, None if k is None else sizes[k]) for i, c, t, k in keyed)
    got = Counter(tuple(r) for r in table_ops.request_count(spark, sf001).collect())
    assert got == want


def test_distance_matrix_pairs(spark, sf001, raw_trips, raw_requests):
    want = {ends(r, 14) for r in raw_trips + raw_requests}
    rows = preparation.distance_matrix(spark, sf001).collect()
    assert {(r.pickup_cell_14, r.dropoff_cell_14) for r in rows} == want and len(rows) == len(want)
    for r in rows[:500]:
        if r.pickup_cell_14 and r.dropoff_cell_14:
            assert r.distance == pytest.approx(round(km(r.pickup_cell_14, r.dropoff_cell_14), 2), abs=0.0101)


def test_weekly_demand_by_cell(spark, sf001, raw_trips):
    groups = defaultdict(list)
    for r in raw_trips:
        t, cell = moment(r["pickup_datetime"]), ends(r, 6)[0]
        if t is None or cell is None:
            continue
        d = integer(r["trip_duration"])
        groups[(cell, t.isoweekday() % 7 + 1, t.hour)].append(d if d is not None and 90 < d < 7200 else None)
    got = {(r.pickup_cell_6, r.day_of_week, r.hour): (r.trips, r.mean_duration)
           for r in profiles.weekly_demand_by_cell(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        kept = [v for v in values if v is not None]
        trips, mean = got[key]
        assert trips == len(values)
        assert (mean is None) if not kept else mean == pytest.approx(sum(kept) / len(kept))
