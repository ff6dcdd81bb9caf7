"""Modelling queries and the response-model job: ``(spark, tables_dir) -> DataFrame``.

Features come from activity strictly before the cut-off; the windows a
model predicts are those sent at or after it, so no outcome leaks into its
own features.  Members are split by a seeded hash of their id.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolens.functions.columns import OFFER_TYPES, hours_between
from promolens.operators import campaigns as C
from promolens.operators import catalog as K
from promolens.operators import members as M
from promolens.operators import models as ML
from promolens.plans.campaign import FEATURE_CUTOFF, CampaignInputs
from promolens.session import ensure_checkpoint_dir, materialize, run_dir
from promolens.sources.writers import write_table

SPLIT_SEED, TRAIN_PCT = 42, 80
FOLD_SEED, FOLDS = 7, 3
PENALTIES = [0.0, 0.01, 0.1]
Z_COLUMNS = {"z_purchases": "n_purchases", "z_spend": "total_spend",
             "z_sent": "offers_sent", "z_completed": "offers_completed"}
RESPONSE_FEATURES = [*(f"is_{t}" for t in OFFER_TYPES), "difficulty", "duration", "income",
                     "n_purchases", "total_spend", "offers_sent", "offers_completed"]


def _features(ci: CampaignInputs) -> DataFrame:
    return C.customer_features(ci.t.members, ci.purchases, ci.outcomes, FEATURE_CUTOFF)


def _splits(ci: CampaignInputs) -> DataFrame:
    return ML.train_test_split(ci.t.members.select("member_id"), "member_id",
                               TRAIN_PCT, SPLIT_SEED)


def scaled_features(ci: CampaignInputs) -> DataFrame:
    """Features of all members as z-scores; they are written once, before any mean is taken."""
    feats = materialize(_features(ci).join(_splits(ci), "member_id", "left"), "member-features", "features")
    return ML.zscore(feats, Z_COLUMNS, fit_on=feats.where(F.col("split") == "train"))


def scale_member_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member features as z-scores with statistics learned from training members."""
    return scaled_features(CampaignInputs(spark, tables_dir)).select(
        "member_id", "split", *Z_COLUMNS)


def segment_members(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Four k-means segments of members by their standardised features."""
    ensure_checkpoint_dir(spark)
    z = scaled_features(CampaignInputs(spark, tables_dir)).select("member_id", *Z_COLUMNS)
    _, out = ML.segment(z, list(Z_COLUMNS), k)
    return out.select("member_id", F.col("cluster").cast("int"))


def place_unseen_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 4) -> DataFrame:
    """Segments learned from training members, kept in ``model``, and the segment of every member.

    Members place by the model as loaded back, so those that it has never seen move nobody else.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir or run_dir(spark, "place_unseen_members")
    z = scaled_features(CampaignInputs(spark, tables_dir)).select("member_id", "split", *Z_COLUMNS)
    ML.segment(z.where(F.col("split") == "train"), list(Z_COLUMNS), k)[0].save(spark, f"{out}/model")
    return ML.Segments.load(spark, f"{out}/model").place(z).select("member_id", "split", "cluster")


def pca_member_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members projected onto the first two principal components of their features."""
    z = scaled_features(CampaignInputs(spark, tables_dir)).select("member_id", *Z_COLUMNS)
    model, out = ML.pca(z, list(Z_COLUMNS), 2)
    ev = [float(x) for x in model.explainedVariance]
    return out.select("member_id", "pc1", "pc2", F.lit(ev[0]).alias("explained1"),
                      F.lit(ev[1]).alias("explained2"))


def response_rows(ci: CampaignInputs) -> DataFrame:
    """Windows sent at or after the cut-off, of listed members, with label and features."""
    types = K.one_hot(ci.t.offer_catalog, "offer_type", OFFER_TYPES).select(
        F.col("id").alias("offer_id"), *[f"is_{t}" for t in OFFER_TYPES])
    income = M.impute_income(M.clean_members(ci.t.members)).select("member_id", "income")
    rows = (ci.outcomes.where(F.col("sent_at") >= F.lit(FEATURE_CUTOFF).cast("timestamp_ntz"))
            .select("send_id", "member_id", "offer_id", "difficulty", "duration",
                    F.col("completed").cast("int").alias("label"))
            .join(ci.t.members.select("member_id"), "member_id", "left_semi")
            .join(types, "offer_id", "left")
            .join(income, "member_id", "left")
            .join(_features(ci).drop("days_since_last_purchase", "n_refunds"), "member_id", "left")
            .join(_splits(ci), "member_id", "left"))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in RESPONSE_FEATURES}
    return rows.withColumns(filled)


def response_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion probability for test members' windows, trained on training members."""
    rows = materialize(response_rows(CampaignInputs(spark, tables_dir)), "response_model", "rows")
    model = ML.logistic(rows.where(F.col("split") == "train"), RESPONSE_FEATURES, "label")
    scored = ML.score(model, rows.where(F.col("split") == "test"), RESPONSE_FEATURES)
    return scored.select("send_id", "member_id", "label", "probability")


def compare_response_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A logistic regression and a random forest for completion, side by side on test windows.

    Each model's ROC AUC is written to ``metrics`` beside the scores.
    """
    out = out_dir or run_dir(spark, "compare_response_models")
    rows = materialize(response_rows(CampaignInputs(spark, tables_dir)), "compare_response_models", "rows")
    train, scored = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    for name, fit in (("p_logistic", ML.logistic), ("p_forest", ML.forest)):
        scored = ML.score(fit(train, RESPONSE_FEATURES, "label"), scored, RESPONSE_FEATURES, name).drop("probability")
    write_table(scored.select("send_id", "label", "p_logistic", "p_forest"), f"{out}/scores", mode="overwrite")
    scores = spark.read.parquet(f"{out}/scores")
    aucs = [(name, ML.roc_auc(scores, "label", name)) for name in ("p_logistic", "p_forest")]
    write_table(spark.createDataFrame(aucs, "model string, roc_auc double"), f"{out}/metrics", mode="overwrite")
    return scores


def _spend_rows(ci: CampaignInputs) -> DataFrame:
    """Spend before the cut-off with income, age and split, of members with both known."""
    clean = M.clean_members(ci.t.members).select("member_id", "income", "age")
    return (_features(ci).select("member_id", F.col("total_spend").cast("double").alias("y"))
            .join(clean, "member_id", "inner")
            .join(_splits(ci), "member_id", "inner")
            .where(F.col("income").isNotNull() & F.col("age").isNotNull())
            .withColumn("age", F.col("age").cast("double")))


def spend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of pre-cut-off spend on income and age (training members)."""
    data = _spend_rows(CampaignInputs(spark, tables_dir)).where(F.col("split") == "train")
    model = ML.regress(materialize(data, "spend_regression", "rows"), ["income", "age"], "y")
    coef = [("intercept", float(model.intercept)), ("income", float(model.coefficients[0])),
            ("age", float(model.coefficients[1]))]
    return spark.createDataFrame(coef, "term string, coefficient double")


def evaluate_spend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R² of the spend line on test members."""
    rows = materialize(_spend_rows(CampaignInputs(spark, tables_dir)), "evaluate_spend_regression", "rows")
    line = ML.regress(rows.where(F.col("split") == "train"), ["income", "age"], "y")
    predicted = (F.lit(float(line.intercept)) + F.col("income") * float(line.coefficients[0])
                 + F.col("age") * float(line.coefficients[1]))
    return ML.regression_metrics(rows.where(F.col("split") == "test").withColumn("p", predicted), "y", "p")


def impute_member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with missing age, income and gender filled per tier, as learned from training members."""
    ci = CampaignInputs(spark, tables_dir)
    clean = M.clean_members(ci.t.members).select(
        "member_id", "tier", F.col("age").cast("double").alias("age"), "income", "gender")
    train = ML.train_test_split(clean, "member_id", TRAIN_PCT, SPLIT_SEED).where(F.col("split") == "train")
    return M.impute(clean, {"age": "mean", "income": "median", "gender": "mode"}, "tier", train)


def fixed_score(outcomes: DataFrame) -> DataFrame:
    """A fixed completion score: 0 for informational offers, else 10 / (10 + difficulty)."""
    s = F.when(F.col("offer_type") == "informational", F.lit(0.0)).otherwise(
        F.try_divide(F.lit(10.0), F.lit(10.0) + F.col("difficulty")))
    return outcomes.select(F.col("completed").cast("int").alias("label"), s.alias("score"))


def evaluate_fixed_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC of the fixed score."""
    scored = fixed_score(CampaignInputs(spark, tables_dir).outcomes)
    scored = materialize(scored.withColumn("predicted", F.coalesce(F.col("score") >= 0.5, F.lit(False))),
                         "evaluate_fixed_score", "scores", cache=False)
    auc = ML.roc_auc(scored, "label", "score")
    return ML.binary_metrics(scored, "label", "predicted").withColumn(
        "roc_auc", F.lit(auc).cast("double"))


def response_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members grouped by how they respond to offers, in the number of groups that separates them best.

    Members with equal counts are one weighted point, so the clustering sees few rows however
    many members there are.  The mean silhouette of each number tried is written to ``tried``.
    """
    ensure_checkpoint_dir(spark)
    out = out_dir or run_dir(spark, "response_segments")
    counts = ["n_sent", "n_viewed", "n_completed"]
    rows = materialize(C.member_offer_summary(CampaignInputs(spark, tables_dir).viewed()).select("member_id", *counts),
                       "response_segments", "members")
    points = rows.groupBy(*counts).agg(F.count(F.lit(1)).alias("members")).withColumns(
        {"viewed_share": F.col("n_viewed") / F.col("n_sent"), "completed_share": F.col("n_completed") / F.col("n_sent")})
    scaled = {"x_sent": "n_sent", "x_viewed": "viewed_share", "x_completed": "completed_share"}
    points = materialize(ML.minmax(points, scaled, points), "response_segments", "points")
    tried = []
    for k in range(2, 7):
        parts = ML.silhouette(ML.segment(points, list(scaled), k, weight="members")[1], list(scaled), "members")
        mean, found = parts.agg(F.sum(F.col("silhouette") * F.col("members")) / F.sum("members"),
                                F.count_distinct("cluster")).first()
        tried.append((k, mean, found == k, parts))
    write_table(spark.createDataFrame([t[:2] for t in tried], "k int, mean_silhouette double"), f"{out}/tried", mode="overwrite")
    best = max(tried, key=lambda t: (t[2], t[1], -t[0]))[3]
    return rows.join(best.select(*counts, F.col("cluster").cast("int"), "silhouette"), counts).select(
        "member_id", "cluster", "silhouette")


FORECAST_DAYS = 14
FORECAST_FEATURES = ["total_spend", "n_purchases", "offers_sent", "offers_completed", "income", "age"]


def forecast_member_spend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What test members spend in the two weeks after the cut-off, forecast from before it.

    The model is learned from training members and kept in ``model``; its errors are written to
    ``metrics``.  Forecasts are whole cents, so the order of additions in a fit does not show.
    """
    out = out_dir or run_dir(spark, "forecast_member_spend")
    ci = CampaignInputs(spark, tables_dir)
    start = F.lit(FEATURE_CUTOFF).cast("timestamp_ntz")
    spent = (ci.purchases.where((F.col("amount") > 0) & (F.col("ts") >= start)
                                & (F.col("ts") < start + F.expr(f"INTERVAL {FORECAST_DAYS} DAYS")))
             .groupBy("member_id").agg(F.sum("amount").cast("decimal(28,2)").alias("actual_spend")))
    people = M.clean_members(ci.t.members).select("member_id", "income", "age").dropDuplicates(["member_id"])
    rows = (ML.train_test_split(people, "member_id", TRAIN_PCT, SPLIT_SEED)
            .join(_features(ci), "member_id").join(spent, "member_id", "left")
            .withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FORECAST_FEATURES})
            .withColumn("actual_spend", F.coalesce("actual_spend", F.lit(0).cast("decimal(28,2)")))
            .withColumn("label", F.col("actual_spend").cast("double")))
    rows = materialize(rows, "forecast_member_spend", "rows")
    model = ML.robust_line(rows.where(F.col("split") == "train"), FORECAST_FEATURES, "label")
    model.write().overwrite().save(f"{out}/model")
    scored = (model.transform(ML.assemble(rows.where(F.col("split") == "test"), FORECAST_FEATURES))
              .select("member_id", "actual_spend",
                      F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("predicted_spend")))
    write_table(scored, f"{out}/forecast", mode="overwrite")
    scored = spark.read.parquet(f"{out}/forecast")
    write_table(ML.regression_metrics(scored, "actual_spend", "predicted_spend"), f"{out}/metrics", mode="overwrite")
    return scored


# Spend of so many days says how fast a member reaches a target; windows of so many are learned from.
HABIT_DAYS, LEARN_DAYS = 28, 14
REACH_FEATURES = ["reach", "log_spend", "log_purchases", "difficulty", "duration", "is_bogo"]


def _habits(purchases: DataFrame, until: str, days_earlier: int = 0) -> DataFrame:
    """Spend and purchases per member in the ``HABIT_DAYS`` before a moment."""
    end = F.lit(until).cast("timestamp_ntz") - F.expr(f"INTERVAL {days_earlier} DAYS")
    recent = (F.col("amount") > 0) & (F.col("ts") < end) & (F.col("ts") >= end - F.expr(f"INTERVAL {HABIT_DAYS} DAYS"))
    return (purchases.where(recent & F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.sum("amount").cast("double").alias("_spend"), F.count(F.lit(1)).alias("_purchases")))


def _reach(df: DataFrame) -> DataFrame:
    """Features of a member and an offer: above all, usual spend in its duration against its target."""
    spend, buys = (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("_spend", "_purchases"))
    target = F.greatest(F.col("difficulty").cast("double"), F.lit(1.0))
    return df.withColumns({
        "reach": F.log((1 + spend * F.col("duration") / HABIT_DAYS) / target), "log_spend": F.log1p(spend),
        "log_purchases": F.log1p(buys), "difficulty": target, "is_bogo": (F.col("offer_type") == "bogo").cast("double")})


def recommend_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The offer that each member is likeliest to complete if it is sent at the cut-off.

    A logistic regression learns from windows that opened and closed in the weeks before, with
    members' habits from before those weeks.  Offers with equal terms are equally likely, so only
    the one with the lowest id is tried.  An offer that is easier for everybody goes to everybody.
    The model is kept in ``model``.
    """
    out = out_dir or run_dir(spark, "recommend_offers")
    t = CampaignInputs(spark, tables_dir).t
    cut = F.lit(FEATURE_CUTOFF).cast("timestamp_ntz")
    purchases = materialize(C.distinct_purchases(t.purchase_log.where(F.col("ts") < cut)), "recommend_offers", "purchases", cache=False)
    windows = C.offer_windows(t.offer_sends.where(F.col("sent_at") < cut), t.offer_catalog)
    past = (C.complete_offers(windows, C.attribute_purchases(purchases, windows))
            .where(F.col("offer_type").isin("bogo", "discount") & (F.col("expires_at") <= cut)
                   & (F.col("sent_at") >= cut - F.expr(f"INTERVAL {LEARN_DAYS} DAYS")))
            .withColumn("label", F.col("completed").cast("double")))
    learned = materialize(_reach(past.join(_habits(purchases, FEATURE_CUTOFF, LEARN_DAYS), "member_id", "left"))
                          .select("label", *REACH_FEATURES), "recommend_offers", "learned")
    model = ML.logistic(learned, REACH_FEATURES, "label", reg=0.001)
    model.write().overwrite().save(f"{out}/model")
    terms = ["offer_type", "difficulty", "duration"]
    valid = (t.offer_catalog.where(F.col("offer_type").isin("bogo", "discount"))
             .join(K.validate_offers(t.offer_catalog).select("id"), "id", "left_anti")
             .groupBy(*terms).agg(F.min("id").alias("offer_id")))
    choices = valid.agg(F.collect_list(F.struct("offer_id", *terms)).alias("_offers"))
    people = t.members.select("member_id").distinct().join(_habits(purchases, FEATURE_CUTOFF), "member_id", "left")
    tried = (people.crossJoin(F.broadcast(choices)).select("member_id", "_spend", "_purchases", F.inline("_offers")))
    p = F.round("probability", 9)
    best = (ML.score(model, _reach(tried), REACH_FEATURES).groupBy("member_id")
            .agg(F.min_by(F.struct("offer_id", p.alias("probability")), F.struct(-p, "offer_id")).alias("_best"))
            .select("member_id", "_best.*"))
    write_table(best, f"{out}/recommendations", mode="overwrite")
    return spark.read.parquet(f"{out}/recommendations")


def _folded_rows(ci: CampaignInputs) -> DataFrame:
    """Response rows with their fold, written in a fixed order so that seeded fits repeat."""
    rows = ML.fold_of(response_rows(ci), "member_id", FOLDS, FOLD_SEED).withColumn("label", F.col("label").cast("double"))
    return materialize(rows.repartition("send_id").sortWithinPartitions("send_id"), "response-rows", "folded")


FOREST_DEPTHS = [3, 6, 9]


def select_response_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune a logistic regression and a random forest on training members and keep the better one.

    Every candidate is measured on folds of members that it has not seen.  The best one is fitted
    again on all training members, kept in ``best_model`` and measured on test members.
    """
    out = out_dir or run_dir(spark, "select_response_model")
    rows = ML.assemble(_folded_rows(CampaignInputs(spark, tables_dir)), RESPONSE_FEATURES)
    train, tried = rows.where(F.col("split") == "train"), []
    for name, estimator, param, settings in (("logistic", ML.logistic_regression("label"), "regParam", PENALTIES),
                                             ("forest", ML.random_forest("label"), "maxDepth", FOREST_DEPTHS)):
        model, means = ML.cross_validate(train, estimator, param, settings, "label", "fold", FOLDS)
        top = max(means)
        tried += [(mean, name, float(setting), model if i == means.index(top) else None)
                  for i, (setting, mean) in enumerate(zip(settings, means))]
    best = max(tried, key=lambda t: (t[0], t[3] is not None))
    best[3].write().overwrite().save(f"{out}/best_model")
    scored = best[3].transform(rows.where(F.col("split") == "test")).withColumn("p", vector_to_array("probability")[1])
    auc = ML.roc_auc(scored, "label", "p")
    return spark.createDataFrame([(name, setting, mean, t is best, auc if t is best else None)
                                  for t in tried for mean, name, setting, _ in [t]],
                                 "model string, setting double, mean_auc double, best boolean, test_auc double")


def cross_validate_response(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Mean ROC AUC per L2 penalty over three member-grouped folds; best marked."""
    rows, grid = _folded_rows(CampaignInputs(spark, tables_dir)).where(F.col("split") == "train"), PENALTIES
    _, means = ML.cross_validate(ML.assemble(rows, RESPONSE_FEATURES), ML.logistic_regression("label"), "regParam",
                                 grid, "label", "fold", FOLDS)
    best = max(range(len(grid)), key=lambda i: (means[i], grid[i]))
    out = out_dir or run_dir(spark, "cross_validate_response")
    best_model = ML.logistic(rows, RESPONSE_FEATURES, "label", reg=float(grid[best]))
    best_model.write().overwrite().save(f"{out}/best_model")
    return spark.createDataFrame(
        [(float(grid[i]), means[i], i == best) for i in range(len(grid))],
        "penalty double, mean_auc double, best boolean")


OPEN_AT = "2025-04-16 00:00:00"
# Days before the scoring moment at which the model looks back at the windows that were open then.
LOOKS_BACK = [11, 14, 18, 21]
OPEN_NUMBERS = {
    "missing_spend": "greatest(difficulty - spend_so_far, 0)", "difficulty": "difficulty", "reward": "reward",
    "days_left": "least(hours_left / 24, 30)", "income": "income", "buys": "ln(1 + coalesce(purchases_28d, 0))",
    "newer": "newer", "daily_spend": "ln(1 + coalesce(spend_28d, 0))",
    "reach": "ln((1 + coalesce(spend_28d, 0) / 28 * least(coalesce(hours_left, 720) / 24, 30)) / (1 + greatest(difficulty - spend_so_far, 0)))",
}


def open_offers(ci: CampaignInputs, until: str, days_back: list[int]) -> DataFrame:
    """Windows as they stood at one or more moments, each while it was open and not yet completed.

    A row has what was known at its moment ``seen_at``: spend so far, time left, the member's
    ``newer`` open windows, which get purchases first, and purchases of the 28 days before.  Nothing
    from ``until`` on is used.  ``completed`` says how the window had ended by then and ``closed`` that
    this will not change much: it is over, or has no end and was open for long.
    """
    end = F.lit(until).cast("timestamp_ntz")
    purchases = materialize(ci.purchases.where((F.col("ts") < end) & F.col("member_id").isNotNull() & (F.col("amount") > 0))
                            .select("purchase_id", "member_id", "ts", "amount"), "open-offers", "purchases", cache=False)
    windows = C.offer_windows(ci.t.offer_sends.where(F.col("sent_at") < end), ci.t.offer_catalog)
    attributed = materialize(C.attribute_purchases(purchases, windows), "open-offers", "attributed", cache=False)
    moments = F.array(*(end - F.expr(f"INTERVAL {d} DAYS") for d in days_back))
    seen = (C.complete_offers(windows, attributed).where(F.col("offer_type") != "informational")
            .select("send_id", "member_id", "offer_id", "offer_type", "reward", "difficulty", "sent_at", "expires_at",
                    "completed_at", F.explode(moments).alias("seen_at"))
            .where((F.col("sent_at") < F.col("seen_at")) & (F.col("expires_at").isNull() | (F.col("expires_at") > F.col("seen_at")))
                   & (F.col("completed_at").isNull() | (F.col("completed_at") >= F.col("seen_at")))))

    def before(rows: DataFrame, key: str, *totals, since: str = "INTERVAL 36500 DAYS") -> DataFrame:
        """Totals per key and moment of what lies before the moment; few moments, so few copies of a row."""
        return (rows.withColumn("seen_at", F.explode(moments))
                .where((F.col("ts") < F.col("seen_at")) & (F.col("ts") >= F.col("seen_at") - F.expr(since)))
                .groupBy(key, "seen_at").agg(*totals))
    spent = before(attributed.where(F.col("send_id").isNotNull()), "send_id", F.sum("amount").cast("double").alias("spend"))
    habits = before(purchases, "member_id", F.sum("amount").cast("double").alias("spend_28d"),
                    F.count(F.lit(1)).alias("purchases_28d"), since="INTERVAL 28 DAYS")
    people = ci.t.members.select("member_id", "gender", "tier", "income").dropDuplicates(["member_id"])
    latest_first = Window.partitionBy("member_id", "seen_at").orderBy(F.desc("sent_at"), F.desc("send_id"))
    return (seen.join(spent, ["send_id", "seen_at"], "left").join(habits, ["member_id", "seen_at"], "left")
            .join(people, "member_id", "left")
            .withColumns({"spend_so_far": F.coalesce("spend", F.lit(0.0)), "hours_left": hours_between("expires_at", "seen_at"),
                          "completed": F.col("completed_at").isNotNull(), "closed": F.col("expires_at").isNull() | (F.col("expires_at") <= end),
                          "newer": F.row_number().over(latest_first) - 1})
            .drop("spend"))


def score_open_offers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How likely each offer that is open at the scoring moment is to be completed in time.

    The model learns from windows that were open at earlier moments and have closed since.  It is
    saved in ``model`` with all steps that prepare its features, and scores raw rows as loaded back.
    """
    out = out_dir or run_dir(spark, "score_open_offers")
    rows = open_offers(CampaignInputs(spark, tables_dir), OPEN_AT, [0, *LOOKS_BACK])
    rows = materialize(rows.repartition("send_id").sortWithinPartitions("send_id", "seen_at"), "score_open_offers", "rows")
    now = F.col("seen_at") == F.lit(OPEN_AT).cast("timestamp_ntz")
    past = rows.where(~now & F.col("closed")).withColumn("label", F.col("completed").cast("double"))
    pipeline = ML.from_raw_rows(OPEN_NUMBERS, ["offer_type", "gender", "tier"], ML.logistic_regression("label", reg=0.001))
    pipeline.fit(past).write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    scored = model.transform(rows.where(now)).select(
        "send_id", "member_id", "offer_id", F.round(vector_to_array("probability")[1], 9).alias("probability"))
    write_table(scored, f"{out}/scores", mode="overwrite")
    return spark.read.parquet(f"{out}/scores")


def response_model_job(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Whole response-model job: features, split, fit, test scores and test metrics."""
    out = out_dir or run_dir(spark, "response_model_job")
    rows = response_rows(CampaignInputs(spark, tables_dir)).select(
        "send_id", "member_id", "split", "label", *RESPONSE_FEATURES)
    write_table(rows, f"{out}/features", mode="overwrite")
    rows = spark.read.parquet(f"{out}/features").cache()
    model = ML.logistic(rows.where(F.col("split") == "train"), RESPONSE_FEATURES, "label")
    model.write().overwrite().save(f"{out}/model")
    scored = ML.score(model, rows.where(F.col("split") == "test"), RESPONSE_FEATURES)
    write_table(scored.select("send_id", "member_id", "label", "probability"),
                f"{out}/test_scores", mode="overwrite")
    scores = spark.read.parquet(f"{out}/test_scores")
    auc = ML.roc_auc(scores, "label", "probability")
    metrics = scores.agg(F.count(F.lit(1)).alias("n_test"),
                         F.count_if(F.col("label") == 1).alias("positives")).withColumn(
        "roc_auc", F.lit(auc).cast("double"))
    write_table(metrics, f"{out}/metrics", mode="overwrite")
    return spark.read.parquet(f"{out}/metrics")
