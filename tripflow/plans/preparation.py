"""Distance lookup, model inputs and model features for both phases.

The jobs chain through Parquet folders: the distance matrix, then inputs per
phase (typed trips with coarse cells and their distance), then
features per phase (calendar parts, 15-minute demand at both cells, and for
training the label in whole minutes). Each step reads what the step before
wrote and replaces its own folder whole on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.geo import cell_distance
from tripflow.operators.columns import CastColumns, DropColumns, RenameColumns, SelectColumns
from tripflow.operators.features import AddMinutes, DurationUnits, RequestCounts, TimeFeatures
from tripflow.operators.geo import CellTokens
from tripflow.operators.lookup import attach
from tripflow.plans.pipe import Branch, chain, has_column
from tripflow.plans.trips import COORDINATE_NAMES, typed_columns, with_end_cells
from tripflow.session import job_dir, use_utc
from tripflow.sources.readers import read_table
from tripflow.sources.sinks import write_parquet

TRAIN, PREDICT = "train", "predict"

# Level of the cells whose pair distance is looked up, and of the model's coarse cells.
MATRIX_LEVEL = 14
COARSE_LEVEL = 6
# Demand slot size and how far back the demand time is shifted, in minutes.
DEMAND_SLOT_MIN = 15
DEMAND_SHIFT_MIN = -15

# Raw columns each phase reads, and the label column of training.
INPUT_COLUMNS = ["id", "passenger_count", "pickup_datetime", *COORDINATE_NAMES]
LABEL_COLUMN = "trip_duration"

# Feature columns in output order; the label comes last when present.
FEATURE_COLUMNS = [
    "id", "passenger_count", "pickup_cell_6", "dropoff_cell_6", "distance", "month", "day_of_month",
    "day_of_week", "hour", "requests_pickup_cell", "requests_dropoff_cell",
]


def _check_phase(phase: str) -> str:
    if phase not in (TRAIN, PREDICT):
        raise ValueError(f"phase must be {TRAIN!r} or {PREDICT!r}, got {phase!r}")
    return phase


# ---------------------------------------------------------------------------
# Distance matrix


def trip_points(raw: DataFrame) -> DataFrame:
    """Typed pickup and dropoff coordinates of a raw trip table."""
    exprs = typed_columns(raw)
    return raw.select(*[exprs[c].alias(c) for c in COORDINATE_NAMES.values()])


def distance_matrix_of(sources: list[DataFrame], level: int = MATRIX_LEVEL, names: tuple[str, str] | None = None,
                       decimals: int | None = 2) -> DataFrame:
    """Distinct directed (pickup cell, dropoff cell) pairs seen in any source, with their distance.

    Pairs are de-duplicated before the distance is computed, with a map-side
    partial aggregation, so a hot pair (a busy taxi stand) costs one row per
    task. Pairs with a NULL cell stay, once each, with NULL distance.
    """
    names = names or (f"pickup_cell_{level}", f"dropoff_cell_{level}")
    points = sources[0]
    for other in sources[1:]:
        points = points.union(other)
    cells = with_end_cells(points, [("pickup_lat", "pickup_lon", {names[0]: level}),
                                    ("dropoff_lat", "dropoff_lon", {names[1]: level})])
    pairs = cells.select(*names).distinct()
    return pairs.withColumn("distance", cell_distance(names[0], names[1], decimals))


def build_distance_matrix(spark: SparkSession, tables_dir: str, level: int = MATRIX_LEVEL,
                          names: tuple[str, str] | None = None, decimals: int | None = 2,
                          folder: str = "distance_matrix") -> DataFrame:
    use_utc(spark)
    sources = [trip_points(read_table(spark, tables_dir, t)) for t in ("trip_records", "trip_requests")]
    matrix = distance_matrix_of(sources, level, names, decimals)
    return write_parquet(matrix, job_dir(spark, tables_dir, folder))


def distance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-14 distance lookup over completed trips and requests, written and read back."""
    return build_distance_matrix(spark, tables_dir)


def distance_matrix_fine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older level-18 lookup with plain cell column names and unrounded distance."""
    return build_distance_matrix(spark, tables_dir, level=18, names=("pickup_cell", "dropoff_cell"), decimals=None,
                                 folder="distance_matrix_fine")


# ---------------------------------------------------------------------------
# Inputs


def preparation_stages(phase: str, keep: tuple[str, ...] = ()):
    """Select, rename and type a raw trip table for ``phase``, then tag both ends with cells.

    Raw columns named in ``keep`` pass through unchanged.
    """
    _check_phase(phase)
    columns = [*INPUT_COLUMNS, *([LABEL_COLUMN] if phase == TRAIN else []), *keep]
    renames = dict(COORDINATE_NAMES)
    types = {"passenger_count": "int", "pickup_datetime": "timestamp",
             **{short: "double" for short in COORDINATE_NAMES.values()}}
    if phase == TRAIN:
        renames[LABEL_COLUMN] = "duration_sec"
        types["duration_sec"] = "int"
    return chain([
        SelectColumns(columns),
        RenameColumns(renames),
        CastColumns(types),
        CellTokens([
            (COARSE_LEVEL, "pickup_lat", "pickup_lon", f"pickup_cell_{COARSE_LEVEL}"),
            (COARSE_LEVEL, "dropoff_lat", "dropoff_lon", f"dropoff_cell_{COARSE_LEVEL}"),
            (MATRIX_LEVEL, "pickup_lat", "pickup_lon", f"pickup_cell_{MATRIX_LEVEL}"),
            (MATRIX_LEVEL, "dropoff_lat", "dropoff_lon", f"dropoff_cell_{MATRIX_LEVEL}"),
        ]),
    ])


def prepared_inputs(raw: DataFrame, matrix: DataFrame | None, phase: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model inputs of ``phase``: one row per raw row, with the distance of its level-14 pair of cells.

    With a matrix (read from files, so that Spark picks the join by its size)
    the distance is looked up; a pair missing from it, or a NULL cell, gives
    NULL. Without one it is computed from each row's own cells, which gives
    the same values and needs neither the other table nor a join.
    """
    tagged = preparation_stages(phase, keep).transform(raw)
    pair = [f"pickup_cell_{MATRIX_LEVEL}", f"dropoff_cell_{MATRIX_LEVEL}"]
    if matrix is None:
        measured = tagged.withColumn("distance", cell_distance(*pair))
        return DropColumns([*COORDINATE_NAMES.values(), *pair]).transform(measured)
    joined = attach(tagged, matrix, [(c, c) for c in pair], ["distance"])
    return DropColumns([*COORDINATE_NAMES.values(), *pair]).transform(joined)


def _scoped(scope: str | None, folder: str) -> str:
    """Folder of a step, inside the calling job's own folder when it builds the step for itself."""
    return f"{scope}/{folder}" if scope else folder


def prepare_inputs(spark: SparkSession, tables_dir: str, phase: str, matrix: DataFrame | None = None,
                   scope: str | None = None) -> DataFrame:
    """Writes the inputs of ``phase`` to their folder and returns a read of it.

    Distances are looked up in ``matrix`` if there is one (see ``prepared_inputs``).
    With ``scope`` the inputs go below that job's own folder, so jobs that
    rebuild their inputs never replace each other's files.
    """
    use_utc(spark)
    table = "trip_records" if _check_phase(phase) == TRAIN else "trip_requests"
    inputs = prepared_inputs(read_table(spark, tables_dir, table), matrix, phase)
    return write_parquet(inputs, job_dir(spark, tables_dir, _scoped(scope, f"{phase}/inputs")))


def prepare_train_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training inputs from completed trips, with distances looked up in their own matrix."""
    matrix = build_distance_matrix(spark, tables_dir, folder="prepare_train_inputs/distance_matrix")
    return prepare_inputs(spark, tables_dir, TRAIN, matrix, "prepare_train_inputs")


def prepare_predict_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction inputs from requested trips, with distances looked up in their own matrix."""
    matrix = build_distance_matrix(spark, tables_dir, folder="prepare_predict_inputs/distance_matrix")
    return prepare_inputs(spark, tables_dir, PREDICT, matrix, "prepare_predict_inputs")


# ---------------------------------------------------------------------------
# Features


def feature_stages():
    """Calendar parts, demand at both coarse cells on the shifted time, and the label in minutes.

    Both demand counts group rows by the slot of ``pickup_datetime`` truncated
    to the second minus 15 minutes, so a count covers the row's shifted slot,
    later trips in it included, and grows with the batch it is computed on.
    """
    shifted = "__demand_time"
    return chain([
        TimeFeatures("pickup_datetime", ["month", "day_of_month", "day_of_week", "hour"]),
        AddMinutes(DEMAND_SHIFT_MIN, "pickup_datetime", shifted),
        RequestCounts(DEMAND_SLOT_MIN, [(f"pickup_cell_{COARSE_LEVEL}", "requests_pickup_cell"),
                                        (f"dropoff_cell_{COARSE_LEVEL}", "requests_dropoff_cell")], shifted),
        Branch(has_column("duration_sec"), then=[
            DurationUnits("minute", "duration_sec", "duration_min"),
            DropColumns(["duration_sec"]),
        ]),
        DropColumns(["pickup_datetime", shifted]),
    ])


def features_of(inputs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Features of prepared inputs, in the model's column order, then the columns in ``keep``."""
    out = feature_stages().transform(inputs)
    label = ["duration_min"] if "duration_min" in out.columns else []
    return out.select(*FEATURE_COLUMNS, *label, *keep)


def extract_features(spark: SparkSession, tables_dir: str, phase: str, inputs: DataFrame | None = None,
                     scope: str | None = None) -> DataFrame:
    """Writes the features of ``phase`` to their folder and returns a read of it (see ``prepare_inputs``)."""
    use_utc(spark)
    if inputs is None:
        inputs = prepare_inputs(spark, tables_dir, phase, scope=scope)
    folder = _scoped(scope, f"{_check_phase(phase)}/features")
    return write_parquet(features_of(inputs), job_dir(spark, tables_dir, folder))


def train_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training features with the label in whole minutes."""
    return extract_features(spark, tables_dir, TRAIN, scope="train_features")


def predict_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction features of requested trips, without a label."""
    return extract_features(spark, tables_dir, PREDICT, scope="predict_features")

