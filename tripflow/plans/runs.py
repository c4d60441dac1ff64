"""Whole runs from raw tables: training (matrix, inputs, features, model) and scoring.

Each step writes its folder whole (replacing an earlier run's) and the next
step reads what was written, so a run stopped part way and started again
recomputes the same folders and never leaves rows of two runs in one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.models import load_or_train, predict_durations_of, saved_model, train_and_evaluate
from tripflow.plans.preparation import PREDICT, TRAIN, build_distance_matrix, extract_features, prepare_inputs
from tripflow.session import job_dir, path_exists, use_utc

# The training run's own lookup, which scoring runs read.
MATRIX_FOLDER = "train_all/distance_matrix"


def train_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance matrix, training inputs, training features and the saved model, with their row counts."""
    use_utc(spark)
    matrix = build_distance_matrix(spark, tables_dir, folder=MATRIX_FOLDER)
    inputs = prepare_inputs(spark, tables_dir, TRAIN, matrix)
    features = extract_features(spark, tables_dir, TRAIN, inputs)
    report = train_and_evaluate(features, job_dir(spark, tables_dir, "model"))
    return report.select(
        F.lit(matrix.count()).cast("bigint").alias("matrix_pairs"),
        F.lit(inputs.count()).cast("bigint").alias("input_rows"),
        F.lit(features.count()).cast("bigint").alias("feature_rows"),
        "train_rows", "holdout_rows", "mae",
    )


def predict_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction inputs, features and predictions of requests, scored with the model of ``train_all``.

    The matrix and model folders of the training run are reused; when either
    is missing the training run is made first.
    """
    use_utc(spark)
    matrix_path = job_dir(spark, tables_dir, MATRIX_FOLDER)
    trained = saved_model(spark, job_dir(spark, tables_dir, "model"))
    if not (trained and path_exists(spark, f"{matrix_path}/_SUCCESS")):
        train_all(spark, tables_dir).collect()
    matrix = spark.read.parquet(matrix_path)
    model = load_or_train(spark, tables_dir)
    inputs = prepare_inputs(spark, tables_dir, PREDICT, matrix)
    features = extract_features(spark, tables_dir, PREDICT, inputs)
    return predict_durations_of(model, features, job_dir(spark, tables_dir, "predict/predictions"))
