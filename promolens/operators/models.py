"""Modelling steps on DataFrames with MLlib.

Splits are seeded hashes of the member id (stable under any partitioning);
scaling statistics are learned from training rows only; fitted models
collect only their parameters to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PCA, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.functions.columns import hash_bucket, safe_div
from promolens.functions.ranking import weight_before
from promolens.session import materialize
from promolens.sources.writers import write_table


def train_test_split(df: DataFrame, key: str, train_pct: int = 80, seed: int = 42,
                     name: str = "split") -> DataFrame:
    """Add ``split`` ('train' or 'test') from md5('<seed>:<key>'): rows of a key stay together."""
    return df.withColumn(name, F.when(hash_bucket(key, seed, 100) < train_pct, "train")
                         .otherwise("test"))


def fold_of(df: DataFrame, key: str, folds: int, seed: int, name: str = "fold") -> DataFrame:
    """Add a cross-validation fold number in [0, folds) from the same seeded key hash."""
    return df.withColumn(name, hash_bucket(key, seed, folds).cast("int"))


def zscore(df: DataFrame, cols: dict[str, str], fit_on: DataFrame) -> DataFrame:
    """Add z-scores ``out = (x - mean) / sd`` (population sd) learned on ``fit_on``.

    ``cols`` maps output names to input columns.  A constant column (sd 0)
    gives 0.  Only the means and deviations reach the driver.
    """
    aggs = []
    for i, src in enumerate(cols.values()):
        x = F.col(src).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = fit_on.agg(*aggs).first()
    out = {}
    for i, (name, src) in enumerate(cols.items()):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(src).cast("double")
        out[name] = (F.lit(0.0) if not s else (x - F.lit(m)) / F.lit(s))
    return df.withColumns(out)


def minmax(df: DataFrame, cols: dict[str, str], fit_on: DataFrame) -> DataFrame:
    """Add columns scaled so that 0 and 1 are the least and largest value of ``fit_on``; constant ones are 0."""
    ends = fit_on.agg(*(f(F.col(c).cast("double")).alias(f"{n}{i}") for i, c in enumerate(cols.values())
                        for n, f in (("a", F.min), ("b", F.max)))).first()
    return df.withColumns({
        name: (F.col(c).cast("double") - F.lit(ends[f"a{i}"])) / F.lit(ends[f"b{i}"] - ends[f"a{i}"])
        if ends[f"a{i}"] != ends[f"b{i}"] else F.lit(0.0) for i, (name, c) in enumerate(cols.items())})


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out,
                           handleInvalid="keep").transform(df)


@dataclass(frozen=True)
class Segments:
    """Cluster centres, which place any row with the same features."""

    features: tuple[str, ...]
    centres: dict[int, tuple[float, ...]]

    def distance(self, cluster: int) -> Column:
        """Squared distance of a row to the centre of a cluster."""
        return sum(((F.col(f) - F.lit(x)) ** 2 for f, x in zip(self.features, self.centres[cluster])), F.lit(0.0))

    def nearest(self) -> Column:
        """``(d, c)``: the nearest cluster and its distance; ties go to the lowest number."""
        return F.array_min(F.array(*(F.struct(self.distance(c).alias("d"), F.lit(c).alias("c")) for c in self.centres)))

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``, the nearest one."""
        return df.withColumn("cluster", self.nearest()["c"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres as a table of one row per cluster."""
        rows = [(c, list(self.features), list(map(float, at))) for c, at in self.centres.items()]
        write_table(spark.createDataFrame(rows, "cluster int, features array<string>, centre array<double>"), path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Segments:
        rows = spark.read.parquet(path).orderBy("cluster").collect()
        return cls(tuple(rows[0].features), {r.cluster: tuple(r.centre) for r in rows})


def segment(df: DataFrame, features: Sequence[str], k: int, seed: int = 42,
            weight: str | None = None) -> tuple[Segments, DataFrame]:
    """k-means clusters per row, refined until the assignment is a stable partition.

    MLlib's KMeans stops after some rounds; more of them follow on the distributed data
    until no row is closer to the mean of another cluster than to its own.  Rows move only for
    a real gain, so the total distance falls with every round and the loop ends.  A cluster
    that lost its rows restarts from the row furthest from its mean; fewer than ``k`` remain
    only where the table has fewer distinct rows.  A row counts as many times as ``weight`` says.
    The model holds the final means, and gives each row the cluster that the result gives it.
    """
    data = assemble(df, features)
    kmeans = KMeans(k=k, seed=seed, tol=0.0, featuresCol="features", predictionCol="cluster")
    model = (kmeans.setWeightCol(weight) if weight else kmeans).fit(data)
    times = F.col(weight) if weight else F.lit(1)
    out = model.transform(data).drop("features").checkpoint()
    while True:
        means = out.groupBy("cluster").agg(*[(F.sum(F.col(f) * times) / F.sum(times)).alias(f) for f in features])
        found = Segments(tuple(features), {r["cluster"]: tuple(r[f] for f in features) for r in means.orderBy("cluster").collect()})
        own = F.coalesce(*(F.when(F.col("cluster") == c, found.distance(c)) for c in found.centres))
        lost = next((c for c in range(k) if c not in found.centres), None)
        if lost is not None:
            far = out.select(*features, own.alias("_d")).orderBy(F.desc("_d")).first()
            if far is None or not far["_d"]:
                return found, found.place(out)
            at = [F.col(f) == F.lit(far[f]) for f in features]
            moved = out.withColumn("_new", F.when(reduce(and_, at), F.lit(lost)).otherwise(F.col("cluster")))
        else:
            best = found.nearest()
            moved = out.withColumn("_new", F.when(best["d"] < own * (1 - 1e-10), best["c"]).otherwise(F.col("cluster")))
        moved = moved.withColumn("_moved", F.col("_new") != F.col("cluster")).checkpoint()
        if moved.where("_moved").isEmpty():
            return found, found.place(out)
        out = moved.withColumn("cluster", F.col("_new")).drop("_new", "_moved")


def silhouette(df: DataFrame, features: Sequence[str], weight: str | None = None) -> DataFrame:
    """Add ``silhouette``: how much closer a row is to its own ``cluster`` than to the next one.

    Distances are mean squared ones.  They follow from each cluster's size, mean and spread, so
    no two rows are ever compared.  A row alone in its cluster scores 0, as do equal rows.
    """
    times = (F.col(weight) if weight else F.lit(1)).cast("double")
    means = [(F.sum(F.col(f) * times) / F.sum(times)).alias(f) for f in features]
    clusters = df.groupBy("cluster").agg(F.sum(times).alias("n"), *means).collect()

    def apart(c) -> Column:
        return sum(((F.col(f) - F.lit(c[f])) ** 2 for f in features), F.lit(0.0))
    inner = {r["cluster"]: r["s"] for r in df.groupBy("cluster").agg(F.sum(times * F.coalesce(
        *(F.when(F.col("cluster") == c["cluster"], apart(c)) for c in clusters))).alias("s")).collect()}
    own = F.coalesce(*(F.when(F.col("cluster") == c["cluster"], F.try_divide(
        apart(c) * c["n"] + inner[c["cluster"]], F.lit(c["n"] - 1))) for c in clusters))
    others = F.array_min(F.array(*(F.when(F.col("cluster") != c["cluster"], apart(c) + inner[c["cluster"]] / c["n"])
                                   for c in clusters)))
    return df.withColumn("silhouette", F.coalesce(F.try_divide(others - own, F.greatest(own, others)), F.lit(0.0)))


def pca(df: DataFrame, features: Sequence[str], k: int) -> tuple[object, DataFrame]:
    """Centred principal-component scores ``pc1..pck``; the model holds explained variance."""
    data = assemble(df, features, "_raw")
    centre = StandardScaler(inputCol="_raw", outputCol="_centred", withMean=True, withStd=False)
    pcs = PCA(k=k, inputCol="_centred", outputCol="_pcs")
    model = Pipeline(stages=[centre, pcs]).fit(data)
    arr = vector_to_array(F.col("_pcs"))
    out = model.transform(data).select(
        *df.columns, *[arr[i].alias(f"pc{i + 1}") for i in range(k)])
    return model.stages[-1], out


def logistic_regression(label: str, reg: float = 0.0, max_iter: int = 100) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol=label, regParam=reg,
                              elasticNetParam=0.0, maxIter=max_iter, standardization=True)


def random_forest(label: str, trees: int = 40, depth: int = 6, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, seed=seed)


def logistic(train: DataFrame, features: Sequence[str], label: str,
             reg: float = 0.0, max_iter: int = 100):
    """Fit a binary logistic regression with an L2 penalty ``reg``."""
    return logistic_regression(label, reg, max_iter).fit(assemble(train, features))


def forest(train: DataFrame, features: Sequence[str], label: str,
           trees: int = 40, depth: int = 6, seed: int = 42):
    """Fit a random forest for a 0/1 label."""
    return random_forest(label, trees, depth, seed).fit(assemble(train, features))


def score(model, df: DataFrame, features: Sequence[str], out: str = "probability") -> DataFrame:
    """Probability of the positive class as a double column."""
    scored = model.transform(assemble(df, features))
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "prediction")


def regress(train: DataFrame, features: Sequence[str], label: str):
    """Least squares with no penalty (normal equations)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                          regParam=0.0, fitIntercept=True)
    return lr.fit(assemble(train, features))


def robust_line(train: DataFrame, features: Sequence[str], label: str):
    """A linear fit that large errors pull less than least squares would (Huber loss)."""
    lr = LinearRegression(featuresCol="features", labelCol=label, loss="huber", solver="l-bfgs", tol=1e-9, maxIter=300)
    return lr.fit(assemble(train, features))


def roc_auc(df: DataFrame, label: str, score_col: str) -> float | None:
    """Probability that a random positive scores above a random negative (ties 1/2).

    Rows are first combined per distinct score; the running count of
    negatives below each score comes from a range-partitioned rank, so no
    task holds all the scores.
    """
    per = materialize(df.groupBy(score_col).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                                F.count_if(F.col(label) == 0).alias("neg")), "roc-auc", "scores", cache=False)
    acc = (weight_before(per, score_col, "neg", name="_neg_below")
           .agg(F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg"))).alias("u"),
                F.sum("pos").alias("p"), F.sum("neg").alias("n")).first())
    if not acc["p"] or not acc["n"]:
        return None
    return float(acc["u"]) / (float(acc["p"]) * float(acc["n"]))


def binary_metrics(df: DataFrame, label: str, predicted: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 in one aggregate."""
    y, p = F.col(label) == 1, F.col(predicted)
    m = df.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
               F.count_if(~y & ~p).alias("tn"), F.count_if(y & ~p).alias("fn"))
    prec = safe_div("tp", F.col("tp") + F.col("fp"))
    rec = safe_div("tp", F.col("tp") + F.col("fn"))
    return m.select(
        "tp", "fp", "tn", "fn",
        safe_div(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
        .alias("accuracy"),
        prec.alias("precision"), rec.alias("recall"),
        F.try_divide(2 * prec * rec, prec + rec).alias("f1"))


def regression_metrics(df: DataFrame, y: str, predicted: str) -> DataFrame:
    """``n``, RMSE, MAE and R² in one row; R² is null for constant ``y``, all are without rows."""
    error = F.col(y) - F.col(predicted)
    return (df.agg(F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("_mse"),
                   F.avg(F.abs(error)).alias("mae"), F.var_pop(y).alias("_var"))
            .select("n", F.sqrt("_mse").alias("rmse"), "mae",
                    (1 - F.try_divide("_mse", F.col("_var"))).alias("r2")))


def from_raw_rows(numbers: dict[str, str], texts: Sequence[str], estimator: Estimator) -> Pipeline:
    """A pipeline that prepares raw rows and then fits ``estimator``; saved, it keeps every step.

    ``numbers`` maps features to SQL expressions over the raw columns; missing results count as 0
    and raise a flag that is a feature of its own.  Each of ``texts`` becomes one 0/1 feature per
    value seen while fitting, in any case and padding; missing and unseen ones share another.
    """
    clean = [f"lower(trim({t})) AS _text_{t}" for t in texts]
    known = [f"nanvl(CAST({e} AS DOUBLE), NULL)" for e in numbers.values()]
    values = [f"coalesce({x}, 0D) AS _{n}, CAST({x} IS NULL AS DOUBLE) AS _no_{n}" for n, x in zip(numbers, known)]
    steps = [SQLTransformer(statement=f"SELECT *, {', '.join(values + clean)} FROM __THIS__")]
    for t in texts:
        steps += [StringIndexer(inputCol=f"_text_{t}", outputCol=f"_index_{t}", handleInvalid="keep", stringOrderType="alphabetAsc"),
                  OneHotEncoder(inputCol=f"_index_{t}", outputCol=f"_hot_{t}", dropLast=False)]
    columns = [c for n in numbers for c in (f"_{n}", f"_no_{n}")] + [f"_hot_{t}" for t in texts]
    return Pipeline(stages=[*steps, VectorAssembler(inputCols=columns, outputCol="features"), estimator])


def cross_validate(train: DataFrame, estimator: Estimator, param: str, settings: Sequence[float | int],
                   label: str, fold_col: str, folds: int, parallelism: int = 4) -> tuple[object, list[float]]:
    """The best model, fitted again on all rows, and the mean ROC AUC of each setting.

    Every setting of one parameter of any classifier is fitted on all folds but one and measured on
    that one, for each fold in turn; so many fits run at a time as ``parallelism`` says.  ``fold_col``
    holds a row's fold, so rows that belong together stay together.
    """
    grid = [{estimator.getParam(param): value} for value in settings]
    evaluator = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC", numBins=0)
    found = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds,
                           foldCol=fold_col, seed=7, parallelism=parallelism).fit(train)
    return found.bestModel, [float(m) for m in found.avgMetrics]
