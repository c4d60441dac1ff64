"""Geographic cells on the public S2 hierarchy, as Spark column functions.

A point (latitude, longitude) is projected onto one of six cube faces, mapped
through the quadratic S2 projection and numbered along a Hilbert curve. The
cell at level L is written as a token: the 64-bit cell id in 16 lower-case hex
digits with trailing zeros removed.

The per-row arithmetic runs as NumPy over Arrow batches inside
``pandas_udf`` kernels, so no Python object is created per row; the id/token
conversion around them stays in native Spark expressions. The kernels are kept
out of Catalyst expressions on purpose: written as a chain of projections the
Hilbert walk makes optimizer plans explode when a filter is pushed through it.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The kernels travel to executors by value, so workers need only NumPy and
# pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LEVEL = 30

# Hilbert curve tables of the S2 scheme, indexed by orientation (0-3).
# Position (0-3) within the parent of the child cell at (i bit, j bit), keyed by 2 * i_bit + j_bit.
IJ_TO_POS = np.array([[0, 1, 3, 2], [0, 3, 1, 2], [2, 3, 1, 0], [2, 1, 3, 0]], dtype=np.int64)
# (i bit, j bit), packed as 2 * i_bit + j_bit, of the child cell at each position.
POS_TO_IJ = np.array([[0, 1, 3, 2], [0, 2, 3, 1], [3, 2, 0, 1], [3, 1, 0, 2]], dtype=np.int64)
# Orientation change (xor mask) after descending into the child at each position.
POS_TO_ORIENTATION = np.array([1, 0, 0, 3], dtype=np.int64)

# Mean Earth radius used for distances between cell centres, in km.
EARTH_RADIUS_KM = 6373.0


def _uv_to_st(u: np.ndarray) -> np.ndarray:
    """Quadratic projection from cube-face coordinate u in [-1, 1] to s in [0, 1]."""
    pos = 0.5 * np.sqrt(1.0 + 3.0 * np.abs(u))
    return np.where(u >= 0, pos, 1.0 - pos)


def _st_to_uv(s: np.ndarray) -> np.ndarray:
    """Inverse of ``_uv_to_st``."""
    hi = (1.0 / 3.0) * (4.0 * s * s - 1.0)
    lo = (1.0 / 3.0) * (1.0 - 4.0 * (1.0 - s) * (1.0 - s))
    return np.where(s >= 0.5, hi, lo)


def _face_uv(x: np.ndarray, y: np.ndarray, z: np.ndarray):
    """Cube face (0-5) and face coordinates (u, v) of unit vectors."""
    ax, ay, az = np.abs(x), np.abs(y), np.abs(z)
    # Largest component; on ties the later axis wins.
    axis = np.where(ax > ay, np.where(ax > az, 0, 2), np.where(ay > az, 1, 2))
    comp = np.choose(axis, [x, y, z])
    face = axis + np.where(comp < 0, 3, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        u = np.select(
            [face == 0, face == 1, face == 2, face == 3, face == 4],
            [y / x, -x / y, -x / z, z / x, z / y],
            -y / z,
        )
        v = np.select(
            [face == 0, face == 1, face == 2, face == 3, face == 4],
            [z / x, z / y, -y / z, y / x, -x / y],
            -x / z,
        )
    return face.astype(np.int64), u, v


def _face_uv_to_xyz(face: np.ndarray, u: np.ndarray, v: np.ndarray):
    """Unnormalised point of face coordinates (u, v) on ``face``."""
    one = np.ones_like(u)
    conds = [face == 0, face == 1, face == 2, face == 3, face == 4]
    x = np.select(conds, [one, -u, -u, -one, v], v)
    y = np.select(conds, [u, one, -v, -v, -one], u)
    z = np.select(conds, [v, v, one, -u, -u], -one)
    return x, y, z


def point_cell_ids(lat_deg: np.ndarray, lon_deg: np.ndarray, level: int) -> np.ndarray:
    """S2 cell ids (as signed int64 bit patterns) of points at ``level``.

    Points with a missing or NaN coordinate, ``|lat| > 90`` or ``|lon| > 180``
    get the invalid id 0.
    """
    lat_deg = np.asarray(lat_deg, dtype=np.float64)
    lon_deg = np.asarray(lon_deg, dtype=np.float64)
    valid = (
        np.isfinite(lat_deg) & np.isfinite(lon_deg) & (np.abs(lat_deg) <= 90.0) & (np.abs(lon_deg) <= 180.0)
    )
    lat = np.radians(np.where(valid, lat_deg, 0.0))
    lon = np.radians(np.where(valid, lon_deg, 0.0))
    cos_lat = np.cos(lat)
    x, y, z = np.cos(lon) * cos_lat, np.sin(lon) * cos_lat, np.sin(lat)
    face, u, v = _face_uv(x, y, z)
    size = float(1 << MAX_LEVEL)
    i = np.clip(np.floor(_uv_to_st(u) * size), 0, size - 1).astype(np.int64)
    j = np.clip(np.floor(_uv_to_st(v) * size), 0, size - 1).astype(np.int64)

    pos = face.astype(np.uint64)
    orientation = face & 1
    for bit in range(MAX_LEVEL - 1, MAX_LEVEL - 1 - level, -1):
        quadrant = ((i >> bit) & 1) * 2 + ((j >> bit) & 1)
        step = IJ_TO_POS[orientation, quadrant]
        pos = (pos << np.uint64(2)) | step.astype(np.uint64)
        orientation = orientation ^ POS_TO_ORIENTATION[step]
    ids = ((pos << np.uint64(1)) | np.uint64(1)) << np.uint64(2 * (MAX_LEVEL - level))
    ids = np.where(valid, ids, np.uint64(0))
    return ids.view(np.int64)


def cell_centres(ids: np.ndarray):
    """Latitude and longitude in radians of the centres of cells given by int64 ids.

    Each id may have its own level. Invalid ids (face above 5, odd number of
    trailing zero bits, or 0) give NaN.
    """
    raw = np.asarray(ids, dtype=np.int64).view(np.uint64)
    lsb = raw & (~raw + np.uint64(1))
    # exponent of the lowest set bit; exact because lsb is a power of two
    _, exp = np.frexp(lsb.astype(np.float64))
    trailing = exp.astype(np.int64) - 1
    face = (raw >> np.uint64(61)).astype(np.int64)
    valid = (raw != 0) & (face < 6) & (trailing % 2 == 0) & (trailing <= 2 * MAX_LEVEL)
    level = np.where(valid, MAX_LEVEL - trailing // 2, 0)

    i = np.zeros(raw.shape, dtype=np.int64)
    j = np.zeros(raw.shape, dtype=np.int64)
    orientation = np.where(valid, face, 0) & 1
    for k in range(1, int(level.max(initial=0)) + 1):
        active = k <= level
        step = ((raw >> np.uint64(61 - 2 * k)) & np.uint64(3)).astype(np.int64)
        quadrant = POS_TO_IJ[orientation, step]
        i = np.where(active, (i << 1) | (quadrant >> 1), i)
        j = np.where(active, (j << 1) | (quadrant & 1), j)
        orientation = np.where(active, orientation ^ POS_TO_ORIENTATION[step], orientation)

    scale = np.ldexp(1.0, -level)
    s = (i.astype(np.float64) + 0.5) * scale
    t = (j.astype(np.float64) + 0.5) * scale
    x, y, z = _face_uv_to_xyz(np.where(valid, face, 0), _st_to_uv(s), _st_to_uv(t))
    lat = np.arctan2(z, np.sqrt(x * x + y * y))
    lon = np.arctan2(y, x)
    nan = np.full(raw.shape, np.nan)
    return np.where(valid, lat, nan), np.where(valid, lon, nan)


def centre_distance_km(ids_a: np.ndarray, ids_b: np.ndarray) -> np.ndarray:
    """Great-circle distance in km between the centres of two cells, row by row."""
    lat1, lon1 = cell_centres(ids_a)
    lat2, lon2 = cell_centres(ids_b)
    dlat = np.sin(0.5 * (lat2 - lat1))
    dlon = np.sin(0.5 * (lon2 - lon1))
    h = dlat * dlat + dlon * dlon * np.cos(lat1) * np.cos(lat2)
    return 2.0 * np.arcsin(np.sqrt(np.minimum(1.0, h))) * EARTH_RADIUS_KM


# ---------------------------------------------------------------------------
# Spark column functions


def _check_level(level: int) -> int:
    if isinstance(level, bool) or not isinstance(level, int) or not 0 <= level <= MAX_LEVEL:
        raise ValueError(f"cell level must be an integer in 0-{MAX_LEVEL}, got {level!r}")
    return level


@functools.lru_cache(maxsize=None)
def _cell_id_udf(level: int):
    def cell_id(lat: pd.Series, lon: pd.Series) -> pd.Series:
        ids = point_cell_ids(lat.to_numpy(np.float64, na_value=np.nan), lon.to_numpy(np.float64, na_value=np.nan),
                             level)
        return pd.Series(ids, dtype="Int64").mask(ids == 0)

    # Declared non-deterministic only to keep the optimizer from copying the
    # call into filters pushed below it (which would evaluate it twice).
    return F.pandas_udf(cell_id, T.LongType()).asNondeterministic()


@functools.lru_cache(maxsize=None)
def _centre_distance_udf():
    def centre_distance(a: pd.Series, b: pd.Series) -> pd.Series:
        ids_a = a.to_numpy(np.int64, na_value=0)
        ids_b = b.to_numpy(np.int64, na_value=0)
        km = centre_distance_km(ids_a, ids_b)
        return pd.Series(km).mask(np.isnan(km))

    return F.pandas_udf(centre_distance, T.DoubleType()).asNondeterministic()


@functools.lru_cache(maxsize=None)
def _centre_udf():
    def centre(ids: pd.Series) -> pd.DataFrame:
        lat, lon = cell_centres(ids.to_numpy(np.int64, na_value=0))
        return pd.DataFrame({"lat": np.degrees(lat), "lon": np.degrees(lon)})

    return F.pandas_udf(centre, "lat double, lon double").asNondeterministic()


def cell_id(lat: Column | str, lon: Column | str, level: int) -> Column:
    """The S2 cell id (bigint) of a point at ``level``; NULL for a missing or out-of-range point."""
    level = _check_level(level)
    lat, lon = F.col(lat) if isinstance(lat, str) else lat, F.col(lon) if isinstance(lon, str) else lon
    return _cell_id_udf(level)(lat.cast("double"), lon.cast("double"))


def id_to_token(ids: Column) -> Column:
    """Token text of a cell id: 16 lower-case hex digits without trailing zeros."""
    return F.rtrim(F.lower(F.lpad(F.hex(ids), 16, "0")), F.lit("0"))


def token_to_id(token: Column | str) -> Column:
    """Cell id (bigint) of a token; NULL when the text is not 1-16 hex digits."""
    token = F.col(token) if isinstance(token, str) else token
    text = F.lower(token)
    return F.when(
        text.rlike("^[0-9a-f]{1,16}$"),
        F.conv(F.rpad(text, 16, "0"), 16, -10).cast("bigint"),
    )


def cell_token(lat: Column | str, lon: Column | str, level: int) -> Column:
    """Token of the level-``level`` S2 cell holding (lat, lon), in degrees.

    NULL when either coordinate is NULL or NaN, ``|lat| > 90`` or ``|lon| > 180``.
    """
    return id_to_token(cell_id(lat, lon, level))


def cell_distance(token_a: Column | str, token_b: Column | str, decimals: int | None = 2) -> Column:
    """Great-circle km between the centres of two cells given by tokens, as float.

    The distance is narrowed to float and, unless ``decimals`` is None, rounded.
    NULL when a token is NULL or not a valid cell.
    """
    dist = _centre_distance_udf()(token_to_id(token_a), token_to_id(token_b)).cast("float")
    return dist if decimals is None else F.round(dist, decimals)


def cell_centre(token: Column | str) -> Column:
    """Centre of the cell with this token, as a struct of ``lat`` and ``lon`` in degrees."""
    return _centre_udf()(token_to_id(token))


def parent_token(token: Column | str, level: int) -> Column:
    """Token of the ancestor at ``level`` of the cell named by ``token`` (the same cell if it is no finer)."""
    level = _check_level(level)
    ids = token_to_id(token)
    lsb = F.shiftleft(F.lit(1).cast("bigint"), 2 * (MAX_LEVEL - level))
    # clear the bits below the level, then set its marker bit
    parent = ids.bitwiseAND(F.bitwise_not(lsb + lsb - 1)).bitwiseOR(lsb)
    own = ids.bitwiseAND(-ids)  # the marker bit of the cell's own level
    return id_to_token(F.when(own >= lsb, ids).otherwise(parent))
