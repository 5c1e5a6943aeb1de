"""Session helpers: a tuned local session for tests and tools, and the
shared folder that write jobs use.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = "local[*]", app: str = "nacflow",
                  shuffle_partitions: int | None = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Pass ``master=None`` under ``spark-submit`` to keep the submitted master.
    On a cluster, use a shuffle partition count
    sized so that each partition holds roughly 128-256 MB at the target
    scale; AQE then coalesces small partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Log times are UTC; calendar days and hour buckets assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Write jobs and lineage cuts go below it, never to a machine-local
    temporary folder.  Raises when the session names no such folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the cluster must name a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def read_if_written(spark: SparkSession, path: str, schema=None):
    """The Parquet table at ``path``, or None when nothing was written there yet.

    Any other failure is raised: taking it for a missing table would lose rows.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/nacflow/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str):
    """Cut lineage by writing ``df`` as Parquet below the shared folder and reading it back.

    One pass computes and writes the rows (a reliable RDD checkpoint computes
    them twice and stores Java-serialized rows); the copy survives lost
    executors because it lives on shared storage.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
