"""Trip-duration models on MLlib: split, index, assemble, fit, evaluate, tune, save and score.

Splits and folds come from a salted hash of the trip id, not from a random
draw per partition, so the same seed gives the same parts whatever the file
layout, and every row of an id falls on one side. Fitting, scoring and
evaluation are distributed MLlib jobs; only metrics and the model's own
category labels (bounded by the number of coarse cells) reach the driver.
"""

from __future__ import annotations

import math
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.plans.preparation import extract_features
from tripflow.session import create_file, folder_names, job_dir, path_exists, use_utc
from tripflow.sources.readers import read_table
from tripflow.sources.sinks import write_parquet

LABEL = "duration_min"
CELL_INPUTS = ["pickup_cell_6", "dropoff_cell_6"]
INDEXED = [f"{c}_idx" for c in CELL_INPUTS]
NUMERIC_INPUTS = ["distance", "month", "day_of_month", "day_of_week", "hour", "requests_pickup_cell",
                  "requests_dropoff_cell"]
# Model inputs in the order they enter the feature vector.
MODEL_INPUTS = INDEXED + NUMERIC_INPUTS
# The same inputs before the cells are indexed.
RAW_INPUTS = CELL_INPUTS + NUMERIC_INPUTS

SEED = 17
HOLDOUT_SHARE = 0.1
FOLDS = 3
TREE_DEPTH = 7
FOREST_TREES, FOREST_DEPTH = 40, 5
MIN_BINS = 100
# Training rows copied without their pickup cell, without their dropoff cell, and without both.
UNSEEN_SHARE = 0.05
# File that marks a saved model as complete.
COMPLETE = "_COMPLETE"
# Model fits run side by side when tuning, at most.
TUNING_PARALLELISM = 8
# Memory that a fit's own copy of a training row takes: its binned inputs and how often each tree draws it.
FIT_ROW_BYTES = 200


# ---------------------------------------------------------------------------
# Splits


def hash_unit(key: Column | str, salt: str) -> Column:
    """A uniform number in [0, 1) from a salted 64-bit hash of ``key``; equal keys get equal numbers."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(salt), key)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def split_part(key: Column | str = "id", seed: int = SEED, test_share: float = HOLDOUT_SHARE) -> Column:
    """``'test'`` for about ``test_share`` of the keys, ``'train'`` for the rest."""
    if not 0.0 <= test_share <= 1.0:
        raise ValueError(f"test share must lie in [0, 1], got {test_share}")
    return F.when(hash_unit(key, f"split-{seed}") < test_share, F.lit("test")).otherwise(F.lit("train"))


def fold_of(key: Column | str = "id", seed: int = SEED, folds: int = FOLDS) -> Column:
    """Fold number 0 .. folds-1 of a key."""
    return F.least(F.floor(hash_unit(key, f"fold-{seed}") * folds), F.lit(folds - 1)).cast("int")


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Completed trips with a seeded 10% test / 90% train part by id."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "trip_records")
    return raw.withColumn("part", split_part("id", seed))


# ---------------------------------------------------------------------------
# Model building blocks


def complete(df: DataFrame, columns: list[str]) -> Column:
    """True when none of ``columns`` is NULL (or NaN, for floating-point columns)."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in columns:
        term = F.col(c).isNotNull()
        if isinstance(kinds[c], (T.FloatType, T.DoubleType)):
            term = term & ~F.isnan(F.col(c))
        cond = cond & term
    return cond


def usable_rows(features: DataFrame) -> DataFrame:
    """Feature rows with every model input and the label present."""
    return features.where(complete(features, RAW_INPUTS + [LABEL]))


def cell_indexer() -> StringIndexer:
    """Cells numbered by falling frequency (ties by text); unseen and NULL cells share the last index."""
    return StringIndexer(inputCols=CELL_INPUTS, outputCols=INDEXED, handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def assembler() -> VectorAssembler:
    """Packs the model inputs; a missing input is kept as NaN and its prediction is blanked later."""
    return VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features", handleInvalid="keep")


def bins_for(indexer: StringIndexerModel) -> int:
    """Enough bins to split every cell category apart (categories include the unseen index)."""
    categories = max(len(labels) + 1 for labels in indexer.labelsArray)
    return max(MIN_BINS, categories + 1)


def regressor(family: str, max_depth: int, num_trees: int | None, bins: int, seed: int = SEED):
    if family == "tree":
        return DecisionTreeRegressor(labelCol=LABEL, featuresCol="features", maxDepth=max_depth, maxBins=bins,
                                     seed=seed)
    if family == "forest":
        if not num_trees:
            raise ValueError("a forest needs a number of trees")
        return RandomForestRegressor(labelCol=LABEL, featuresCol="features", maxDepth=max_depth, maxBins=bins,
                                     numTrees=int(num_trees), seed=seed)
    raise ValueError(f"unknown model family {family!r}; expected 'tree' or 'forest'")


def training_vectors(indexer: StringIndexerModel, rows: DataFrame) -> DataFrame:
    """Label and packed model inputs of each row, all that a regressor reads."""
    return assembler().transform(indexer.transform(rows)).select(LABEL, "features")


def fit_model(train: DataFrame, family: str = "tree", max_depth: int = TREE_DEPTH, num_trees: int | None = None,
              seed: int = SEED, fit_rows: DataFrame | None = None) -> PipelineModel:
    """Indexers fitted on ``train``, and a regressor fitted on ``fit_rows`` (``train`` if not given)."""
    indexer = cell_indexer().fit(train)
    # a fit reads its rows several times; they are indexed and packed once
    vectors = training_vectors(indexer, train if fit_rows is None else fit_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = regressor(family, max_depth, num_trees, bins_for(indexer), seed).fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel([indexer, assembler(), fitted])


def fit_duration_model(train: DataFrame, family: str = "tree", max_depth: int = TREE_DEPTH,
                       num_trees: int | None = None, seed: int = SEED) -> PipelineModel:
    """The model that predicts trip durations: it also learns what a trip from or to an unknown cell takes."""
    return fit_model(train, family, max_depth, num_trees, seed, with_unseen_cells(train))


def score(model: PipelineModel, df: DataFrame, prediction_col: str = "prediction") -> DataFrame:
    """``df`` with the model's prediction; NULL where a model input is missing. No helper column is kept."""
    scored = model.transform(df)
    prediction = F.when(complete(df, RAW_INPUTS), F.col("prediction"))
    return scored.select(*[df[c] for c in df.columns], prediction.alias(prediction_col))


def with_unseen_cells(train: DataFrame, share: float = UNSEEN_SHARE) -> DataFrame:
    """``train`` plus copies of a few rows with one or both cells unknown.

    The last category index stands for cells that training never saw. The
    copies give it rows, so a trip from a new cell gets a usual duration.
    """
    unit = hash_unit("id", "unseen-cells")
    copies = train.where(unit < 3 * share)
    for cell, known in zip(CELL_INPUTS, (unit < share, (unit >= share) & (unit < 2 * share)), strict=True):
        copies = copies.withColumn(cell, F.when(known, F.col(cell)))
    return train.unionByName(copies)


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Saves the model in a new folder below ``path`` and returns the copy loaded back from it.

    A marker written last makes it the current model, so a save that stops
    part way leaves the model before it in use.
    """
    spark = SparkSession.active()
    folder = f"{path}/{time.time_ns():020d}"
    model.write().save(folder)
    loaded = PipelineModel.load(folder)
    create_file(spark, f"{folder}/{COMPLETE}")
    return loaded


def saved_model(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest completely saved model below ``path``."""
    for name in sorted(folder_names(spark, path), reverse=True):
        if path_exists(spark, f"{path}/{name}/{COMPLETE}"):
            return f"{path}/{name}"
    return None


def mean_absolute_error(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    return scored.agg(F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"))


# ---------------------------------------------------------------------------
# Jobs on training features


def _train_features(spark: SparkSession, tables_dir: str, scope: str) -> DataFrame:
    """Training features rebuilt from the raw tables into the folder of job ``scope``."""
    return extract_features(spark, tables_dir, "train", scope=scope)


def _predict_features(spark: SparkSession, tables_dir: str, scope: str) -> DataFrame:
    """Prediction features rebuilt from the raw tables into the folder of job ``scope``."""
    return extract_features(spark, tables_dir, "predict", scope=scope)


def train_and_evaluate(features: DataFrame, model_path: str, seed: int = SEED) -> DataFrame:
    """Fits the depth-7 tree on the train part, saves and reloads it, and scores the hold-out with the copy.

    One row: train_rows, holdout_rows and the hold-out mean absolute error.
    """
    usable = usable_rows(features).withColumn("part", split_part("id", seed))
    model = fit_duration_model(usable.where(F.col("part") == "train"), seed=seed)
    reloaded = save_model(model, model_path)
    is_test = F.col("part") == "test"
    sizes = usable.agg(F.count_if(~is_test).alias("train_rows"), F.count_if(is_test).alias("holdout_rows"))
    return sizes.crossJoin(mean_absolute_error(score(reloaded, usable.where(is_test))))  # one row each


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error of the duration tree trained on the training features; the model is saved."""
    return train_and_evaluate(_train_features(spark, tables_dir, "train_model"), job_dir(spark, tables_dir, "model"))


def load_or_train(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> PipelineModel:
    """The saved duration model of these tables, trained and saved first when there is none.

    A job that has the training features already passes them in ``features``.
    """
    path = job_dir(spark, tables_dir, "model")
    if saved_model(spark, path) is None:
        if features is None:
            features = _train_features(spark, tables_dir, "model_training")
        train_and_evaluate(features, path).collect()
    return PipelineModel.load(saved_model(spark, path))


def predict_durations_of(model: PipelineModel, features: DataFrame, out_path: str) -> DataFrame:
    """Scores prediction features, writes them to ``out_path`` and returns a read of it."""
    return write_parquet(score(model, features), out_path)


def predict_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction features scored with the saved model, written for reporting."""
    model = load_or_train(spark, tables_dir)
    features = _predict_features(spark, tables_dir, "predict_durations")
    return predict_durations_of(model, features, job_dir(spark, tables_dir, "predict/predictions"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the duration model as fitted and of its copy saved and loaded back, side by side."""
    features = _train_features(spark, tables_dir, "model_roundtrip")
    usable = usable_rows(features).withColumn("part", split_part("id"))
    model = fit_duration_model(usable.where(F.col("part") == "train"))
    reloaded = save_model(model, job_dir(spark, tables_dir, "roundtrip_model"))
    rows = _predict_features(spark, tables_dir, "model_roundtrip")
    rows = rows.where(complete(rows, RAW_INPUTS))
    first = score(model, rows, "first_prediction")
    both = score(reloaded, first, "reloaded_prediction")
    return both.select("id", F.col("first_prediction").alias("prediction"), "reloaded_prediction")


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup cell index of the training features: one row per cell plus one for NULL / unseen."""
    features = _train_features(spark, tables_dir, "index_categories").select("pickup_cell_6")
    indexer = StringIndexer(inputCol="pickup_cell_6", outputCol="cell_index", handleInvalid="keep",
                            stringOrderType="frequencyDesc").fit(features)
    counts = features.where(F.col("pickup_cell_6").isNotNull()).groupBy("pickup_cell_6").agg(
        F.count(F.lit(1)).alias("trips"))
    nulls = features.agg(F.count_if(F.col("pickup_cell_6").isNull()).alias("trips")).select(
        F.lit(None).cast("string").alias("pickup_cell_6"), "trips")
    return indexer.transform(counts.unionByName(nulls)).select("pickup_cell_6", "trips", "cell_index")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine model inputs of each complete training row as an array of doubles."""
    features = _train_features(spark, tables_dir, "assemble_features")
    indexer = cell_indexer().fit(features)
    rows = indexer.transform(features.where(complete(features, RAW_INPUTS)))
    packed = assembler().transform(rows)
    return packed.select("id", vector_to_array("features").alias("features"))


def _fit_and_score_all(spark: SparkSession, tables_dir: str, family: str, depth: int,
                       trees: int | None) -> DataFrame:
    features = _train_features(spark, tables_dir, f"{family}_regression")
    rows = features.where(complete(features, RAW_INPUTS))
    model = fit_model(rows.where(F.col(LABEL).isNotNull()), family, depth, trees)
    return score(model, rows).select("id", LABEL, "prediction")


def tree_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A depth-7 regression tree fitted on all complete labelled training rows, scoring every complete row."""
    return _fit_and_score_all(spark, tables_dir, "tree", TREE_DEPTH, None)


def forest_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 40-tree, depth-5 random forest fitted on all complete labelled training rows.

    Every row with complete inputs is scored, labelled or not.
    """
    return _fit_and_score_all(spark, tables_dir, "forest", FOREST_DEPTH, FOREST_TREES)


def evaluate_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of always predicting the mean label: the baseline a duration model must beat."""
    labelled = _train_features(spark, tables_dir, "evaluate_mae").where(F.col(LABEL).isNotNull()).select(LABEL)
    mean = labelled.agg(F.avg(LABEL)).first()[0]
    mean_col = F.lit(mean).cast("double")
    # over no rows both the mean and the error come out NULL
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(mean_col).alias("mean_label"),
        F.avg(F.abs(F.col(LABEL) - mean_col)).alias("mae"),
    )


# ---------------------------------------------------------------------------
# Model selection


def _candidates(grid: DataFrame) -> list[dict]:
    """The grid's candidates; a fixed configuration table of a few rows."""
    return [r.asDict() for r in grid.orderBy("candidate_id").collect()]


def fits_side_by_side(spark: SparkSession, rows: int) -> int:
    """How many fits on ``rows`` rows to run at once.

    Each fit stores its own copy of the rows and reads it for every level of
    its trees. Copies that do not fit in memory together push each other out
    to disk, and every level then waits for them. The copies may take half of
    the free storage memory. The rest is left for the counts of the fits, and
    because the driver's share, which holds no rows, is part of the sum.
    """
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    free = sum(e.totalOnHeapStorageMemory() - e.usedOnHeapStorageMemory() for e in executors)
    return max(1, min(TUNING_PARALLELISM, free // 2 // max(1, rows * FIT_ROW_BYTES)))


def cross_validated_errors(train: DataFrame, candidates: list[dict], seed: int = SEED,
                           folds: int = FOLDS) -> list[dict]:
    """Mean absolute error of each candidate on each fold, fitted on the other folds.

    The rows of a fold are indexed and packed once for all candidates, whose
    fits run side by side as far as memory allows, like MLlib's cross-validator
    with parallelism.
    """
    keyed = train.withColumn("__fold", fold_of("id", seed, folds))
    errors = []
    for fold in range(folds):
        fit_rows = keyed.where(F.col("__fold") != fold)
        indexer = cell_indexer().fit(fit_rows)
        # every fit reads these several times; hold them in executor storage
        # (spilling to disk) until the fold is done
        vectors = training_vectors(indexer, with_unseen_cells(fit_rows)).persist(StorageLevel.MEMORY_AND_DISK)
        held = training_vectors(indexer, keyed.where(F.col("__fold") == fold)).persist(StorageLevel.MEMORY_AND_DISK)

        def run(cand, fold=fold, indexer=indexer, vectors=vectors, held=held):
            model = regressor(cand["family"], cand["max_depth"], cand.get("num_trees"), bins_for(indexer),
                              seed).fit(vectors)
            row = model.transform(held).agg(F.count(F.lit(1)).alias("n"),
                                            F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("mae")).first()
            return {"candidate_id": cand["candidate_id"], "fold": fold, "fold_rows": row["n"], "mae": row["mae"]}

        try:
            rows = vectors.count()  # stored before the fits start, or each of them would compute it
            with ThreadPoolExecutor(max_workers=fits_side_by_side(train.sparkSession, rows)) as pool:
                errors += pool.map(run, candidates)
        finally:
            vectors.unpersist()
            held.unpersist()
    return sorted(errors, key=lambda e: (e["candidate_id"], e["fold"]))


CV_SCHEMA = "candidate_id bigint, fold int, fold_rows bigint, mae double"


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of every grid candidate on each of 3 seeded folds of the training part."""
    features = _train_features(spark, tables_dir, "cross_validate")
    train = usable_rows(features).where(split_part("id") == "train")
    grid = read_table(spark, tables_dir, "tuning_grid")
    errors = cross_validated_errors(train, _candidates(grid))
    return spark.createDataFrame([(e["candidate_id"], e["fold"], e["fold_rows"], e["mae"]) for e in errors],
                                 CV_SCHEMA)


def select_best(spark: SparkSession, features: DataFrame, grid: DataFrame, model_path: str, metrics_path: str,
                seed: int = SEED) -> DataFrame:
    """Cross-validates the grid, refits the best candidate on the train part and scores the hold-out.

    The best candidate has the lowest mean fold error, ties to the lower id.
    Saves the refitted model and the per-candidate metrics table.
    """
    usable = usable_rows(features).withColumn("part", split_part("id", seed))
    train = usable.where(F.col("part") == "train")
    candidates = _candidates(grid)
    errors = cross_validated_errors(train, candidates, seed)
    cv = {}
    for c in candidates:  # a fold without rows has no error
        found = [e["mae"] for e in errors if e["candidate_id"] == c["candidate_id"] and e["mae"] is not None]
        cv[c["candidate_id"]] = sum(found) / len(found) if found else None
    best_id = min(cv, key=lambda k: (math.inf if cv[k] is None else cv[k], k))
    best = next(c for c in candidates if c["candidate_id"] == best_id)
    model = fit_duration_model(train, best["family"], best["max_depth"], best.get("num_trees"), seed)
    save_model(model, model_path)
    holdout = mean_absolute_error(score(model, usable.where(F.col("part") == "test"))).first()["mae"]
    metrics = spark.createDataFrame(
        [(k, v, k == best_id, holdout if k == best_id else None) for k, v in cv.items()],
        "candidate_id bigint, cv_mae double, is_best boolean, holdout_mae double",
    )
    report = grid.join(metrics, "candidate_id", "left").select(
        "candidate_id", "family", "max_depth", "num_trees", "cv_mae", "is_best", "holdout_mae")
    return write_parquet(report, metrics_path)


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-candidate cross-validated error, the chosen candidate and its hold-out error."""
    features = _train_features(spark, tables_dir, "select_model")
    grid = read_table(spark, tables_dir, "tuning_grid")
    return select_best(spark, features, grid, job_dir(spark, tables_dir, "selected_model"),
                       job_dir(spark, tables_dir, "selection_metrics"))


# ---------------------------------------------------------------------------
# Model reports


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each of the nine model inputs in the duration tree trained on the train part.

    The importances are the fitted tree's own summary (one value per input,
    summing to 1), ranked from most to least important.
    """
    features = _train_features(spark, tables_dir, "feature_importance")
    usable = usable_rows(features).withColumn("part", split_part("id"))
    model = fit_duration_model(usable.where(F.col("part") == "train"))
    weights = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(MODEL_INPUTS, weights), key=lambda r: (-r[1], r[0]))
    rows = [(i + 1, name, float(w)) for i, (name, w) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, model_input string, importance double")


def error_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out error of the duration tree per pickup hour: where in the day the model is weakest."""
    features = _train_features(spark, tables_dir, "error_by_hour")
    usable = usable_rows(features).withColumn("part", split_part("id"))
    model = fit_duration_model(usable.where(F.col("part") == "train"))
    scored = score(model, usable.where(F.col("part") == "test"))
    return scored.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("mae"),
        F.avg(LABEL).alias("mean_minutes"),
    )
