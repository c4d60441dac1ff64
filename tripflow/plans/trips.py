"""Typing, cleaning and cell tagging of raw trip tables.

Every trip job starts here: raw text cells become typed values (NULL when
unreadable), points get S2 cell tokens, and the exploration cleaning keeps
plausible trips while a quarantine keeps the rest with the rule each broke.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import cell_distance as cell_distance_of
from tripflow.functions.geo import cell_token as cell_token_of
from tripflow.functions.typing import parse_date, parse_decimal, parse_integer, parse_timestamp
from tripflow.session import job_dir, use_utc
from tripflow.sources.readers import TRIP_RECORD_COLUMNS, read_table
from tripflow.sources.sinks import write_parquet

# Raw coordinate columns and the short names typed tables use for them.
COORDINATE_NAMES = {
    "pickup_longitude": "pickup_lon",
    "pickup_latitude": "pickup_lat",
    "dropoff_longitude": "dropoff_lon",
    "dropoff_latitude": "dropoff_lat",
}

# Columns of typed completed trips, in order.
TYPED_TRIP_COLUMNS = [
    "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "trip_duration",
]

# Trip duration bounds of the cleaning step, in seconds, both exclusive.
MIN_TRIP_SECONDS = 90
MAX_TRIP_SECONDS = 7200

# Cell levels the exploration tags pickups with.
EXPLORATION_LEVELS = (12, 18)


def typed_columns(raw: DataFrame) -> dict:
    """Typed expressions for whichever raw trip columns ``raw`` has, keyed by output name."""
    out = {}
    present = set(raw.columns)
    if "id" in present:
        out["id"] = F.col("id")
    if "vendor_id" in present:
        out["vendor_id"] = parse_integer("vendor_id")
    for name in ("pickup_datetime", "dropoff_datetime"):
        if name in present:
            out[name] = parse_timestamp(name)
    if "passenger_count" in present:
        out["passenger_count"] = parse_integer("passenger_count")
    for raw_name, short in COORDINATE_NAMES.items():
        if raw_name in present:
            out[short] = parse_decimal(raw_name)
    if "trip_duration" in present:
        out["trip_duration"] = parse_integer("trip_duration")
    return out


def typed_trips(raw: DataFrame) -> DataFrame:
    """Completed trips with typed values; unreadable text gives NULL, every row stays."""
    exprs = typed_columns(raw)
    return raw.select(*[exprs[c].alias(c) for c in TYPED_TRIP_COLUMNS])


def _missing(typed: DataFrame) -> F.Column:
    """True when any of the ten typed trip fields is NULL or NaN."""
    cond = None
    for name in TYPED_TRIP_COLUMNS:
        c = F.col(name)
        term = c.isNull() | F.isnan(c) if name in COORDINATE_NAMES.values() else c.isNull()
        cond = term if cond is None else cond | term
    return cond


def with_cells(df: DataFrame, lat: str, lon: str, levels: dict[str, int]) -> DataFrame:
    """Adds cell tokens of the point (lat, lon) at several levels, named by ``levels``."""
    return with_end_cells(df, [(lat, lon, levels)])


def with_end_cells(df: DataFrame, points: list[tuple[str, str, dict[str, int]]]) -> DataFrame:
    """Adds cell tokens of several points, each at several levels, in one projection.

    One projection means one pass of the rows through the cell kernels,
    however many tokens are added.
    """
    return df.withColumns({name: cell_token_of(lat, lon, level)
                           for lat, lon, levels in points for name, level in levels.items()})


def plausible(typed: DataFrame) -> DataFrame:
    """Typed trips with every field present, passengers, and a duration strictly within 90-7200 s."""
    keep = (
        ~_missing(typed)
        & (F.col("passenger_count") > 0)
        & (F.col("trip_duration") > MIN_TRIP_SECONDS)
        & (F.col("trip_duration") < MAX_TRIP_SECONDS)
    )
    return typed.where(keep)


def cleaned(typed: DataFrame) -> DataFrame:
    """Plausible complete trips, tagged with their pickup cells at levels 12 and 18.

    Drops rows missing any typed field, without passengers, or with a
    duration not strictly between 90 and 7200 seconds. Out-of-range points are
    kept with NULL cells. ``vendor_id`` is not kept.
    """
    kept = plausible(typed).drop("vendor_id")
    return with_cells(kept, "pickup_lat", "pickup_lon", {f"cell_l{lv}": lv for lv in EXPLORATION_LEVELS})


def rejection_reason(typed_view: dict) -> F.Column:
    """First cleaning rule a row breaks, from its typed values, or NULL when it passes."""
    missing = None
    for name in TYPED_TRIP_COLUMNS:
        c = typed_view[name]
        term = c.isNull() | F.isnan(c) if name in COORDINATE_NAMES.values() else c.isNull()
        missing = term if missing is None else missing | term
    duration = typed_view["trip_duration"]
    return (
        F.when(missing, F.lit("missing_field"))
        .when(typed_view["passenger_count"] <= 0, F.lit("no_passengers"))
        .when((duration <= MIN_TRIP_SECONDS) | (duration >= MAX_TRIP_SECONDS), F.lit("duration_out_of_range"))
    )


def rejected(raw: DataFrame) -> DataFrame:
    """Raw trips the cleaning drops, text unchanged, with the first rule each breaks."""
    reason = rejection_reason(typed_columns(raw))
    return raw.select(*TRIP_RECORD_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Jobs on a folder of tables


def type_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed completed trips, one row per raw row."""
    use_utc(spark)
    return typed_trips(read_table(spark, tables_dir, "trip_records"))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration cleaning of completed trips, with pickup cells at levels 12 and 18."""
    use_utc(spark)
    return cleaned(typed_trips(read_table(spark, tables_dir, "trip_records")))


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of dropped trips, written to the job's quarantine folder and read back."""
    use_utc(spark)
    out = rejected(read_table(spark, tables_dir, "trip_records"))
    return write_parquet(out, job_dir(spark, tables_dir, "quarantine/trip_records"))


def add_cell_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup cells of every completed trip at levels 12 and 18."""
    use_utc(spark)
    typed = typed_trips(read_table(spark, tables_dir, "trip_records"))
    tagged = with_cells(typed, "pickup_lat", "pickup_lon", {f"cell_l{lv}": lv for lv in EXPLORATION_LEVELS})
    return tagged.select("id", "cell_l12", "cell_l18")


def cell_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-14 cells of both ends of every completed trip."""
    use_utc(spark)
    typed = typed_trips(read_table(spark, tables_dir, "trip_records"))
    cells = with_end_cells(typed, [("pickup_lat", "pickup_lon", {"pickup_cell_14": 14}),
                                   ("dropoff_lat", "dropoff_lon", {"dropoff_cell_14": 14})])
    return cells.select("id", "pickup_cell_14", "dropoff_cell_14")


def cell_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance between the level-14 pickup and dropoff cells of every request."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "trip_requests")
    typed = raw.select("id", *[typed_columns(raw)[c].alias(c) for c in COORDINATE_NAMES.values()])
    cells = with_end_cells(typed, [("pickup_lat", "pickup_lon", {"pickup_cell_14": 14}),
                                   ("dropoff_lat", "dropoff_lon", {"dropoff_cell_14": 14})])
    return cells.select(
        "id", "pickup_cell_14", "dropoff_cell_14",
        cell_distance_of("pickup_cell_14", "dropoff_cell_14", 2).alias("distance"),
    )


def parse_pickup_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar date of each pickup read by the exact pattern yyyy-MM-dd HH:mm:ss; no stripping."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "trip_records")
    return raw.select("id", parse_date("pickup_datetime", "yyyy-MM-dd HH:mm:ss", strip_text=False).alias("pickup_date"))


def parse_pickup_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff times read by the exact pattern yyyy-MM-dd HH:mm:ss; no stripping."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "trip_records")
    return raw.select(
        "id",
        parse_timestamp("pickup_datetime", "yyyy-MM-dd HH:mm:ss", strip_text=False).alias("pickup_datetime"),
        parse_timestamp("dropoff_datetime", "yyyy-MM-dd HH:mm:ss", strip_text=False).alias("dropoff_datetime"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results, over tables registered under their names

STRIP_SQL = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _int_sql(c: str) -> str:
    s = STRIP_SQL.format(c=c)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS INTEGER) END"


def _double_sql(c: str) -> str:
    s = STRIP_SQL.format(c=c)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END"


def _ts_sql(c: str, strip: bool = True) -> str:
    s = STRIP_SQL.format(c=c) if strip else c
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({s}, '%Y-%m-%d %H:%M:%S') END")


# Typed value of each raw field, by output name.
TYPED_FIELDS_SQL = {
    "vendor_id": _int_sql("vendor_id"),
    "pickup_datetime": _ts_sql("pickup_datetime"),
    "dropoff_datetime": _ts_sql("dropoff_datetime"),
    "passenger_count": _int_sql("passenger_count"),
    "pickup_lon": _double_sql("pickup_longitude"),
    "pickup_lat": _double_sql("pickup_latitude"),
    "dropoff_lon": _double_sql("dropoff_longitude"),
    "dropoff_lat": _double_sql("dropoff_latitude"),
    "trip_duration": _int_sql("trip_duration"),
}

# Typed completed trips.
TYPED_TRIPS_SQL = "SELECT id, " + ", ".join(f"{e} AS {n}" for n, e in TYPED_FIELDS_SQL.items()) + " FROM trip_records"

# Pickup dates read by the exact pattern, without stripping.
PICKUP_DATES_SQL = (
    f"SELECT id, CAST({_ts_sql('pickup_datetime', strip=False)} AS DATE) AS pickup_date FROM trip_records"
)

# Pickup and dropoff times read by the exact pattern, without stripping.
PICKUP_TIMESTAMPS_SQL = (
    f"SELECT id, {_ts_sql('pickup_datetime', strip=False)} AS pickup_datetime, "
    f"{_ts_sql('dropoff_datetime', strip=False)} AS dropoff_datetime FROM trip_records"
)

_MISSING_SQL = " OR ".join(
    [f"t_{c} IS NULL" for c in TYPED_FIELDS_SQL] + [f"isnan(t_{c})" for c in COORDINATE_NAMES.values()]
)

# Raw trips the cleaning drops, with the first rule broken.
REJECTED_TRIPS_SQL = f"""
WITH t AS (
  SELECT *, {", ".join(f"{e} AS t_{n}" for n, e in TYPED_FIELDS_SQL.items())} FROM trip_records
), r AS (
  SELECT *, CASE WHEN {_MISSING_SQL} THEN 'missing_field'
                 WHEN t_passenger_count <= 0 THEN 'no_passengers'
                 WHEN t_trip_duration <= 90 OR t_trip_duration >= 7200 THEN 'duration_out_of_range' END AS reason
  FROM t
)
SELECT {", ".join(TRIP_RECORD_COLUMNS)}, reason FROM r WHERE reason IS NOT NULL
"""

# Exploration cleaning without the cell columns (the tokens are checked apart).
CLEAN_TRIPS_NO_CELLS_SQL = f"""
SELECT id, pickup_datetime, dropoff_datetime, passenger_count, pickup_lon, pickup_lat, dropoff_lon, dropoff_lat,
       trip_duration
FROM ({TYPED_TRIPS_SQL})
WHERE NOT ({_MISSING_SQL.replace("t_", "")}) AND passenger_count > 0 AND trip_duration > 90 AND trip_duration < 7200
"""
