"""Saved models score what they have never seen; tuners and folds keep members together."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from promolens.operators import models
from promolens.plans import campaign, modelling
from promolens.sources.tables import read_table


@pytest.fixture(scope="module")
def blobs(spark):
    chance = np.random.default_rng(4)
    rows = []
    for i in range(600):
        y = i % 2
        rows.append((i, i // 6, float(chance.normal(3 * y)), None if i % 11 == 0 else float(chance.normal(y)),
                     [" A", "b"][y] if i % 7 else None, float(y)))
    return spark.createDataFrame(rows, "id long, member long, x double, gap double, kind string, label double").repartition(4).cache()


def test_loaded_model_scores_raw_rows(spark, blobs, tmp_path):
    pipeline = models.from_raw_rows({"x": "x", "gap": "gap", "far": "x * x"}, ["kind"], models.logistic_regression("label", reg=0.01))
    pipeline.fit(blobs.where("id < 400")).write().save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    scored = loaded.transform(blobs.where("id >= 400")).withColumn("p", vector_to_array("probability")[1])
    assert models.roc_auc(scored, "label", "p") > 0.95
    odd = spark.createDataFrame([(None, float("nan"), "never seen"), (1.0, None, None)], "x double, gap double, kind string")
    assert all(0 <= r.p <= 1 for r in loaded.transform(odd).select(vector_to_array("probability")[1].alias("p")).collect())


@pytest.mark.parametrize("kind,param,settings", [
    (models.logistic_regression, "regParam", [0.0, 100.0]), (models.random_forest, "maxDepth", [1, 4])])
def test_tuner_measures_each_setting_on_other_members(blobs, kind, param, settings):
    estimator = kind("label")
    rows = models.assemble(models.fold_of(blobs, "member", 3, 7), ["x"])
    assert rows.groupBy("member").agg(F.count_distinct("fold").alias("n")).where("n > 1").isEmpty()
    best, means = models.cross_validate(rows, estimator, param, settings, "label", "fold", 3)
    assert best.getOrDefault(param) == settings[means.index(max(means))]
    for setting, mean in zip(settings, means):
        aucs = []
        for fold in range(3):
            fitted = estimator.copy({estimator.getParam(param): setting}).fit(rows.where(F.col("fold") != fold))
            seen = fitted.transform(rows.where(F.col("fold") == fold)).withColumn("p", vector_to_array("rawPrediction")[1])
            aucs.append(models.roc_auc(seen, "label", "p"))
        assert mean == pytest.approx(np.mean(aucs), abs=0.02)


def test_segments_are_kept_as_a_model(spark, sf0001, tmp_path):
    out = modelling.place_unseen_members(spark, sf0001, str(tmp_path))
    z = modelling.scale_member_features(spark, sf0001)
    rows = z.join(out.drop("split"), "member_id").toPandas()
    x, own, train = rows[list(modelling.Z_COLUMNS)].to_numpy(), rows.cluster.to_numpy(), (rows.split == "train").to_numpy()
    assert len(rows) == z.count() and set(own[train]) == {0, 1, 2, 3}
    centres = np.array([x[train & (own == c)].mean(axis=0) for c in range(4)])
    far = np.linalg.norm(x[:, None] - centres, axis=2)
    assert (far[np.arange(len(x)), own] <= far.min(axis=1) * (1 + 1e-9)).all()
    again = models.Segments.load(spark, f"{tmp_path}/model").place(z).select("member_id", "cluster")
    assert again.exceptAll(out.select("member_id", "cluster")).isEmpty()


def test_zscore_of_training_rows_is_centred(spark, sf0001):
    rows = modelling.scale_member_features(spark, sf0001).where("split = 'train'").toPandas()[list(modelling.Z_COLUMNS)]
    assert np.allclose(rows.mean(), 0, atol=1e-9) and np.allclose(rows.std(ddof=0), 1)


def test_components_are_orthogonal_and_explain_most(spark, sf0001):
    rows = modelling.pca_member_features(spark, sf0001).toPandas()
    z = modelling.scale_member_features(spark, sf0001).toPandas()[list(modelling.Z_COLUMNS)].to_numpy()
    shares = np.sort(np.linalg.eigvalsh(np.cov(z.T)))[::-1] / np.cov(z.T).trace()
    assert abs(rows.pc1.mean()) < 1e-9 and abs(np.corrcoef(rows.pc1, rows.pc2)[0, 1]) < 1e-6
    assert np.allclose([rows.explained1[0], rows.explained2[0]], shares[:2])


def test_confusion_counts(spark):
    rows = [(1, True)] * 3 + [(1, False)] * 2 + [(0, True)] + [(0, False)] * 4
    got = models.binary_metrics(spark.createDataFrame(rows, "y int, p boolean"), "y", "p").first()
    assert tuple(got) == pytest.approx((3, 1, 4, 2, 0.7, 0.75, 0.6, 2 * 0.75 * 0.6 / 1.35))


def test_least_squares_finds_a_line(spark):
    rows = [(float(a), float(b), 2.0 + 3 * a - b) for a in range(5) for b in range(4)]
    line = models.regress(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y")
    assert (line.intercept, *line.coefficients) == pytest.approx((2, 3, -1))


def test_open_offers_are_scored_from_the_past(spark, sf001, tmp_path):
    scores = modelling.score_open_offers(spark, sf001)
    ends = campaign.complete_offers(spark, sf001)
    at = dt.datetime(2025, 4, 16)
    still = ends.where((F.col("sent_at") < at) & (F.col("expires_at").isNull() | (F.col("expires_at") > at)) & (F.col("offer_type") != "informational")
                       & (F.col("completed_at").isNull() | (F.col("completed_at") >= at)))
    both = still.join(scores.select("send_id", "probability"), "send_id").withColumn("label", F.col("completed").cast("int")).cache()
    assert both.count() == still.count() == scores.count()
    assert models.roc_auc(both, "label", "probability") > 0.65
    for name, time in (("members", None), ("offer_catalog", None), ("offer_sends", "sent_at"), ("purchase_log", "ts")):
        table = read_table(spark, sf001, name)
        (table.where(F.col(time) < at) if time else table).write.parquet(f"{tmp_path}/{name}.parquet")
    past = {r.send_id: r.probability for r in modelling.score_open_offers(spark, str(tmp_path)).collect()}
    assert past == pytest.approx({r.send_id: r.probability for r in scores.collect()}, abs=1e-6)


def test_response_models_are_better_than_chance(spark, sf001, tmp_path):
    rows = modelling.select_response_model(spark, sf001, str(tmp_path)).collect()
    assert len(rows) == 6 and all(r.mean_auc > 0.6 for r in rows)
    best, = [r for r in rows if r.best]
    assert best.mean_auc == max(r.mean_auc for r in rows) and best.test_auc > 0.6
    job = modelling.response_model_job(spark, sf001).first()
    scores = modelling.response_model(spark, sf001)
    assert (job.n_test, job.positives) == (scores.count(), scores.where("label = 1").count()) and job.roc_auc > 0.6
    pairs = modelling.compare_response_models(spark, sf001)
    assert pairs.count() == job.n_test and models.roc_auc(pairs, "label", "p_forest") > 0.6
