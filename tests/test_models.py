"""Duration models: split and fold laws, fitted-model invariants, saving, tuning and scoring."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripflow.plans import models, outcomes, preparation, runs
from tripflow.session import job_dir


@pytest.fixture(scope="module")
def features(spark, sf001):
    return preparation.extract_features(spark, sf001, "train")


def test_split_is_by_id_near_share_and_repeatable(spark, sf001):
    split = models.holdout_split(spark, sf001)
    per_id = split.groupBy("id").agg(F.countDistinct("part").alias("parts"))
    assert per_id.where("parts > 1").count() == 0
    d = split.select("id").distinct().count()
    test_ids = split.where("part = 'test'").select("id").distinct().count()
    assert abs(test_ids - 0.1 * d) <= 4 * math.sqrt(0.09 * d) + 1
    again = models.holdout_split(spark, sf001).repartition(7)
    assert sorted(again.where("part = 'test'").select("id").distinct().collect()) == sorted(
        split.where("part = 'test'").select("id").distinct().collect())


def test_folds_cover_and_keep_ids_together(spark, features):
    folded = features.withColumn("fold", models.fold_of("id"))
    assert {r.fold for r in folded.select("fold").distinct().collect()} == {0, 1, 2}
    assert folded.groupBy("id").agg(F.countDistinct("fold").alias("n")).where("n > 1").count() == 0


def test_train_model_laws(spark, sf001, features):
    path = os.path.join(spark.sparkContext.getConf().get("spark.checkpoint.dir", "/tmp"), "test-model")
    row = models.train_and_evaluate(features, path).first()
    usable = models.usable_rows(features)
    assert row.train_rows + row.holdout_rows == usable.count()
    assert 0.08 <= row.holdout_rows / usable.count() <= 0.12
    split = usable.withColumn("part", models.split_part("id"))
    mean = split.where("part = 'train'").agg(F.avg(models.LABEL)).first()[0]
    baseline = split.where("part = 'test'").agg(F.avg(F.abs(F.col(models.LABEL) - mean))).first()[0]
    assert row.mae < baseline
    assert models.train_and_evaluate(features, path).first() == row


def test_tree_leaves_are_label_means(spark, sf001):
    out = models.tree_regression(spark, sf001)
    leaves = out.groupBy("prediction").agg(F.avg(models.LABEL).alias("mean"), F.count(F.lit(1)).alias("n")).collect()
    assert len(leaves) <= 128
    assert all(abs(r.prediction - r["mean"]) < 1e-6 * max(1.0, abs(r["mean"])) for r in leaves)
    mae = out.agg(F.avg(F.abs(F.col(models.LABEL) - F.col("prediction")))).first()[0]
    overall = out.agg(F.avg(models.LABEL)).first()[0]
    assert mae < out.agg(F.avg(F.abs(F.col(models.LABEL) - overall))).first()[0]


def test_forest_predictions_lie_within_the_labels(spark, sf001):
    out = models.forest_regression(spark, sf001)
    assert out.count() == models.assemble_features(spark, sf001).count()
    out = models.forest_regression(spark, sf001)
    bounds = out.agg(F.min(models.LABEL), F.max(models.LABEL), F.min("prediction"), F.max("prediction")).first()
    assert bounds[0] <= bounds[2] and bounds[3] <= bounds[1]
    mean = out.agg(F.avg(models.LABEL)).first()[0]
    errors = out.agg(F.avg(F.abs(F.col(models.LABEL) - F.col("prediction"))),
                     F.avg(F.abs(F.col(models.LABEL) - mean))).first()
    assert errors[0] < errors[1]
    # a rerun replaces the job's folders, so read this run's rows before starting it
    first = sorted(out.collect())
    assert sorted(models.forest_regression(spark, sf001).collect()) == first


def test_index_categories(spark, sf001):
    rows = models.index_categories(spark, sf001).collect()
    cells = [r for r in rows if r.pickup_cell_6 is not None]
    null_row = [r for r in rows if r.pickup_cell_6 is None]
    assert len(null_row) == 1 and null_row[0].cell_index == len(cells)
    ordered = sorted(cells, key=lambda r: (-r.trips, r.pickup_cell_6))
    assert [r.cell_index for r in ordered] == [float(i) for i in range(len(cells))]


def test_assembled_vectors(spark, sf001):
    out = models.assemble_features(spark, sf001)
    row = out.first()
    assert len(row.features) == 9 and all(isinstance(x, float) for x in row.features)
    # made-up features: cell "b" is the commoner pickup, so it gets index 0
    columns = [*models.CELL_INPUTS, *models.NUMERIC_INPUTS]
    rows = spark.createDataFrame([("a", "z", 1.5, 2, 3, 4, 5, 6, 7), ("b", "z", 2.5, 3, 4, 5, 6, 7, 8),
                                  ("b", "z", 2.5, 3, 4, 5, 6, 7, 8)], columns)
    packed = models.assembler().transform(models.cell_indexer().fit(rows).transform(rows)).select("features").collect()
    assert [list(r.features) for r in packed[:2]] == [[1, 0, 1.5, 2, 3, 4, 5, 6, 7], [0, 0, 2.5, 3, 4, 5, 6, 7, 8]]


def test_roundtrip_shows_the_model_that_scores(spark, sf001):
    models.train_model(spark, sf001).collect()
    rows = models.model_roundtrip(spark, sf001).collect()
    assert rows and all(r.prediction == r.reloaded_prediction for r in rows)
    scored = models.predict_durations(spark, sf001).where("prediction IS NOT NULL")
    assert sorted((r.id, r.prediction) for r in rows) == sorted((r.id, r.prediction) for r in scored.collect())


def test_predictions_keep_rows_and_blank_missing_inputs(spark, sf0001):
    preds = models.predict_durations(spark, sf0001)
    feats = preparation.extract_features(spark, sf0001, "predict")
    assert preds.count() == feats.count() and "features" not in preds.columns
    incomplete = preds.where(~models.complete(preds, models.RAW_INPUTS))
    assert incomplete.where("prediction IS NOT NULL").count() == 0
    complete = preds.where(models.complete(preds, models.RAW_INPUTS))
    assert complete.where("prediction IS NULL OR isnan(prediction)").count() == 0
    per_input = complete.groupBy(*models.RAW_INPUTS).agg(F.countDistinct("prediction").alias("n"))
    assert per_input.where("n > 1").count() == 0


def test_cross_validation_and_selection(spark, sf0001):
    cv = models.cross_validate(spark, sf0001)
    rows = cv.collect()
    assert len(rows) == 24
    assert sorted(models.cross_validate(spark, sf0001).collect()) == sorted(rows)
    per_candidate = {}
    for r in rows:
        per_candidate.setdefault(r.candidate_id, []).append(r.fold_rows)
    assert len({tuple(v) for v in per_candidate.values()}) == 1
    report = models.select_model(spark, sf0001).collect()
    best = [r for r in report if r.is_best]
    assert len(best) == 1 and best[0].cv_mae == min(r.cv_mae for r in report)
    assert best[0].holdout_mae is not None and all(r.holdout_mae is None for r in report if not r.is_best)


def test_evaluate_mae_baseline(spark, sf0001):
    row = models.evaluate_mae(spark, sf0001).first()
    assert row.rows > 0 and row.mae > 0


def test_outcome_error(spark, sf0001):
    row = outcomes.outcome_mae(spark, sf0001).first()
    assert row.matched <= row.scored_requests and (row.mae is None) == (row.matched == 0)


def test_whole_runs_repeat(spark, sf0001):
    first = runs.train_all(spark, sf0001).first()
    assert first.input_rows == first.feature_rows
    assert runs.train_all(spark, sf0001).first() == first
    scored = runs.predict_all(spark, sf0001)
    assert scored.count() == spark.read.parquet(os.path.join(sf0001, "trip_requests.parquet")).count()


def test_scoring_trains_a_model_when_none_is_saved(spark, sf0001, tmp_path):
    # a fresh copy of the tables has no saved model yet, so scoring must train one first
    import shutil

    for name in ("trip_records", "trip_requests", "trip_outcomes", "tuning_grid"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    row = outcomes.outcome_mae(spark, str(tmp_path)).first()
    assert row.scored_requests > 0 and row.matched <= row.scored_requests


def test_model_reports(spark, sf0001):
    weights = models.feature_importance(spark, sf0001).collect()
    assert [r["rank"] for r in weights] == list(range(1, 10))
    assert sorted(r.model_input for r in weights) == sorted(models.MODEL_INPUTS)
    assert sum(r.importance for r in weights) == pytest.approx(1.0)
    assert [r.importance for r in weights] == sorted((r.importance for r in weights), reverse=True)
    hours = models.error_by_hour(spark, sf0001).collect()
    holdout = models.train_model(spark, sf0001).first().holdout_rows
    assert sum(r.rows for r in hours) == holdout and all(0 <= r.hour <= 23 and r.mae >= 0 for r in hours)


def test_error_by_hour_adds_up_to_the_error_of_the_model(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    hours = models.error_by_hour(spark, tables).collect()
    mean = sum(r.rows * r.mae for r in hours) / sum(r.rows for r in hours)
    assert mean == pytest.approx(models.train_model(spark, tables).first().mae)


def test_model_beats_the_mean_at_every_size(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    report = models.train_model(spark, tables).first()
    rows = models.usable_rows(preparation.train_features(spark, tables)).withColumn("part", models.split_part("id"))
    mean = rows.where("part = 'train'").agg(F.avg("duration_min")).first()[0]
    usual = rows.where("part = 'test'").agg(F.avg(F.abs(F.col("duration_min") - mean))).first()[0]
    assert report.mae < usual
    # a made-up request from a cell that no trip was seen in
    model = models.load_or_train(spark, tables)
    strange = rows.limit(20).withColumn("pickup_cell_6", F.lit("nowhere")).drop("part")
    assert models.score(model, strange).agg(F.max("prediction")).first()[0] < 24 * 60


def test_half_saved_model_is_ignored(spark, sf0001):
    runs.train_all(spark, sf0001).collect()
    path = job_dir(spark, sf0001, "model")
    good = models.saved_model(spark, path)
    spark.createDataFrame([(1,)], "a int").write.mode("overwrite").parquet(f"{path}/99999999999999999999/metadata")
    assert models.saved_model(spark, path) == good
    assert runs.predict_all(spark, sf0001).count() > 0


def test_error_on_known_labels(spark):
    scored = spark.createDataFrame([(10, 12.0), (5, 1.0), (None, 3.0), (7, None)], "duration_min int, prediction double")
    assert models.mean_absolute_error(scored).first().mae == 3.0


def test_empty_fold_has_no_say(spark, sf0001):
    features = preparation.train_features(spark, sf0001)
    one_fold = features.where(models.fold_of("id") != 0)
    grid = spark.createDataFrame([(1, "tree", 2, None), (2, "tree", 3, None)],
                                 "candidate_id bigint, family string, max_depth int, num_trees int")
    work = tempfile.mkdtemp(prefix="select-")
    best = models.select_best(spark, one_fold, grid, f"{work}/model", f"{work}/metrics")
    assert best.where("is_best").count() == 1


def test_a_fit_prepares_its_rows_once(spark, sf0001):
    rows = models.usable_rows(preparation.train_features(spark, sf0001))
    computed = spark.sparkContext.accumulator(0)

    def counted(value):
        computed.add(1)
        return value

    seen = rows.withColumn("distance", F.udf(counted, "float")("distance"))
    models.fit_model(seen, "forest", 3, 2)
    assert computed.value == rows.count()


def test_tuning_indexes_each_fold_once(spark, sf0001, monkeypatch):
    rows = models.usable_rows(preparation.train_features(spark, sf0001))
    made, indexer = [], models.cell_indexer
    monkeypatch.setattr(models, "cell_indexer", lambda: made.append(1) or indexer())
    candidates = [{"candidate_id": i, "family": "tree", "max_depth": i} for i in (1, 2)]
    errors = models.cross_validated_errors(rows, candidates)
    assert [(e["candidate_id"], e["fold"]) for e in errors] == [(c, f) for c in (1, 2) for f in range(models.FOLDS)]
    assert len(made) == models.FOLDS


def test_tuning_runs_only_as_many_fits_at_once_as_memory_holds(spark, sf0001, monkeypatch):
    assert models.fits_side_by_side(spark, 1000) == models.TUNING_PARALLELISM
    assert models.fits_side_by_side(spark, 10**12) == 1
    rows = models.usable_rows(preparation.train_features(spark, sf0001))
    candidates = [{"candidate_id": i, "family": "tree", "max_depth": i} for i in (1, 2, 3)]
    side_by_side = models.cross_validated_errors(rows, candidates)
    running, peak, regressor = [], [], models.regressor

    def watched(*args):
        made = regressor(*args)
        fit = made.fit

        def counted_fit(vectors):
            running.append(1)
            peak.append(len(running))
            try:
                return fit(vectors)
            finally:
                running.pop()

        made.fit = counted_fit
        return made

    monkeypatch.setattr(models, "regressor", watched)
    monkeypatch.setattr(models, "FIT_ROW_BYTES", 1 << 40)  # no two copies fit
    assert models.cross_validated_errors(rows, candidates) == side_by_side
    assert len(peak) == len(candidates) * models.FOLDS and max(peak) == 1
