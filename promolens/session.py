"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "promolens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    Times are computed as ``timestamp_ntz`` so results do not depend on the
    session time zone, but UTC is pinned anyway for anything printed.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ...) because checkpoints and
    intermediate tables have to survive the loss of any executor.  Only a
    local-mode session without the setting gets a private temporary folder,
    which is then registered as the session's checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder that "
            "survives executor loss (set it to an HDFS/S3/ABFS path)")
    root = tempfile.mkdtemp(prefix="promolens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to use."""
    root = checkpoint_root(spark)
    jsc = spark.sparkContext._jsc
    if jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def materialize(df, job: str, name: str, cache: bool = True):
    """Write ``df`` to a fresh table under the shared root and read it back.

    Iterative steps (model fits, repeated scans) then start from a short
    lineage that survives executor loss: a lost cached block is re-read
    from the table, not recomputed from the raw inputs.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/{name}"
    df.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    return back.cache() if cache else back
