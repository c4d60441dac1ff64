"""Cell tokens and distances: golden values, the hierarchy, NULL rules and properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.functions.geo import (
    MAX_LEVEL,
    cell_centres,
    cell_distance,
    cell_token,
    centre_distance_km,
    parent_token,
    point_cell_ids,
)
from tripflow.operators.geo import CellDistance, CellToken


def token_of(cell_id: int) -> str:
    return format(int(np.int64(cell_id).view(np.uint64)), "016x").rstrip("0")


def id_of(token: str) -> np.int64:
    return np.array([int(token.ljust(16, "0"), 16)], dtype=np.uint64).view(np.int64)[0]


def decode(cell_id: int):
    """Face, level and (i, j) of a cell id, decoded bit by bit from the Hilbert position."""
    raw = int(np.int64(cell_id).view(np.uint64))
    face = raw >> 61
    trailing = (raw & -raw).bit_length() - 1
    level = MAX_LEVEL - trailing // 2
    pos_to_ij = [[0, 1, 3, 2], [0, 2, 3, 1], [3, 2, 0, 1], [3, 1, 0, 2]]
    flip = [1, 0, 0, 3]
    i = j = 0
    o = face & 1
    for k in range(1, level + 1):
        d = (raw >> (61 - 2 * k)) & 3
        q = pos_to_ij[o][d]
        i, j = (i << 1) | (q >> 1), (j << 1) | (q & 1)
        o ^= flip[d]
    return face, level, i, j


def face_st(lat: float, lon: float):
    """Face and (s, t) of a point, straight from the S2 definitions, one point at a time."""
    la, lo = math.radians(lat), math.radians(lon)
    p = (math.cos(lo) * math.cos(la), math.sin(lo) * math.cos(la), math.sin(la))
    a = [abs(c) for c in p]
    axis = (0 if a[0] > a[2] else 2) if a[0] > a[1] else (1 if a[1] > a[2] else 2)
    face = axis + (3 if p[axis] < 0 else 0)
    x, y, z = p
    uv_of = {0: lambda: (y / x, z / x), 1: lambda: (-x / y, z / y), 2: lambda: (-x / z, -y / z),
             3: lambda: (z / x, y / x), 4: lambda: (z / y, -x / y), 5: lambda: (-y / z, -x / z)}
    u, v = uv_of[face]()

    def st(w):
        return 0.5 * math.sqrt(1 + 3 * w) if w >= 0 else 1 - 0.5 * math.sqrt(1 - 3 * w)

    return face, st(u), st(v)


GOLDEN_LEVEL_12 = [(-77.135816, -12.05737, "ba64c31"), (-77.06939, -12.091752, "ba64dd1"),
                   (-76.998312, -12.083219, "ba64de1")]


@pytest.mark.parametrize("lat,lon,token", GOLDEN_LEVEL_12)
def test_golden_level_12_tokens(lat, lon, token):
    assert token_of(point_cell_ids([lat], [lon], 12)[0]) == token


@pytest.mark.parametrize("level,token", [(6, "89c3"), (12, "89c2585"), (14, "89c25855"), (18, "89c25855a9"),
                                         (30, "89c25855a994b5b7")])
def test_new_york_at_several_levels(level, token):
    assert token_of(point_cell_ids([40.758], [-73.9855], level)[0]) == token


def test_six_faces_at_level_zero():
    lat = [0, 0, 90, 0, 0, -90]
    lon = [0, 90, 0, 180, -90, 0]
    assert [token_of(c) for c in point_cell_ids(lat, lon, 0)] == ["1", "3", "5", "7", "9", "b"]


def test_random_points_fall_inside_their_cells():
    rng = np.random.default_rng(7)
    lat, lon = rng.uniform(-90, 90, 2000), rng.uniform(-180, 180, 2000)
    for level in (0, 6, 14, 18, 30):
        ids = point_cell_ids(lat, lon, level)
        for k in range(0, 2000, 37):
            face, lv, i, j = decode(ids[k])
            f, s, t = face_st(lat[k], lon[k])
            size = 2.0 ** lv
            assert (face, lv) == (f, level)
            assert i / size <= s <= (i + 1) / size and j / size <= t <= (j + 1) / size


def test_centre_maps_back_to_its_cell():
    rng = np.random.default_rng(3)
    lat, lon = rng.uniform(-90, 90, 5000), rng.uniform(-180, 180, 5000)
    for level in (0, 1, 6, 12, 14, 18, 30):
        ids = point_cell_ids(lat, lon, level)
        clat, clon = cell_centres(ids)
        assert (point_cell_ids(np.degrees(clat), np.degrees(clon), level) == ids).all()


def test_golden_distance_and_laws():
    a, b = id_of("9105c87"), id_of("9105c85")
    d = centre_distance_km(np.array([a, b, a]), np.array([b, a, a]))
    assert d[0] == pytest.approx(2.507733, abs=1e-5)
    assert d[1] == d[0]
    assert d[2] == 0.0


def test_invalid_points_get_no_cell(spark):
    # made-up coordinates, some deliberately broken
    rows = [(1, None, 0.0), (2, float("nan"), 0.0), (3, 90.5, 0.0), (4, 0.0, -180.5), (5, 0.0, 0.0),
            (6, -90.0, 180.0)]
    df = spark.createDataFrame(rows, "k int, lat double, lon double")
    got = {r.k: r.t for r in df.select("k", cell_token("lat", "lon", 14).alias("t")).collect()}
    assert got[1] is None and got[2] is None and got[3] is None and got[4] is None
    assert got[5] is not None and got[6] is not None


def test_level_out_of_range_is_rejected():
    with pytest.raises(ValueError):
        CellToken(31)
    with pytest.raises(ValueError):
        CellToken(-1)


def test_spark_tokens_match_kernel(spark):
    rng = np.random.default_rng(11)
    pts = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 300), rng.uniform(-180, 180, 300))]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r.t for r in CellToken(14, "lat", "lon", "t").transform(df).collect()]
    want = [token_of(c) for c in point_cell_ids([p[0] for p in pts], [p[1] for p in pts], 14)]
    assert got == want


def test_parent_token_is_the_coarser_cell(spark):
    rng = np.random.default_rng(5)
    pts = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 200), rng.uniform(-180, 180, 200))]
    df = spark.createDataFrame(pts, "lat double, lon double")
    out = df.select(cell_token("lat", "lon", 18).alias("fine"), cell_token("lat", "lon", 12).alias("coarse"))
    rows = out.select("coarse", parent_token("fine", 12).alias("parent")).collect()
    assert all(r.coarse == r.parent for r in rows)


def test_children_centres_share_the_parent(spark):
    # the four children of the level-11 cell holding a point all have that cell as parent
    parent = point_cell_ids([-12.05737], [-77.135816], 11)[0]
    raw = int(np.int64(parent).view(np.uint64))
    lsb = raw & -raw
    children = [np.array([raw - lsb + lsb // 4 * (2 * k + 1)], dtype=np.uint64).view(np.int64)[0]
                for k in range(4)]
    lat, lon = cell_centres(np.array(children))
    ids = point_cell_ids(np.degrees(lat), np.degrees(lon), 11)
    assert all(c == parent for c in ids)


def test_spark_distance_rounding_and_nulls(spark):
    df = spark.createDataFrame([("9105c87", "9105c85"), ("9105c85", "9105c87"), ("9105c87", "9105c87"),
                                (None, "9105c87"), ("zz", "9105c87")], "a string, b string")
    got = [r.d for r in CellDistance("a", "b", "d").transform(df).collect()]
    assert got[0] == pytest.approx(2.51) and got[1] == got[0] and got[2] == 0.0
    assert got[3] is None and got[4] is None
    unrounded = df.select(cell_distance("a", "b", None).alias("d")).first().d
    assert unrounded == pytest.approx(2.507733, abs=1e-4)


def test_no_row_at_a_time_python_in_plan(spark):
    df = spark.range(10).select(F.lit(1.0).alias("lat"), F.lit(2.0).alias("lon"))
    plan = CellToken(14, "lat", "lon", "t").transform(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" in plan


def test_filter_on_a_token_keeps_one_kernel_pass(spark):
    df = spark.range(100).select((F.col("id") / 10.0).alias("lat"), (F.col("id") / 5.0).alias("lon"))
    tagged = CellToken(14, "lat", "lon", "t").transform(df)
    filtered = tagged.where(F.col("t").isNotNull() & (F.col("t") != "1"))
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert len(filtered._jdf.queryExecution().optimizedPlan().toString()) < 5000


def test_parent_at_a_finer_level_is_the_cell_itself(spark):
    row = spark.range(1).select(parent_token(F.lit("89c3"), 12).alias("p"), parent_token(F.lit("89c3"), 4).alias("q")).first()
    assert row.p == "89c3" and row.q != "89c3"
