"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that keep results exact and plans efficient at scale: UTC for the
# naive timestamps, AQE for runtime coalescing and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Folders written by the job that runs in this thread, if it removes them at its end.
_work_files: ContextVar[list[str] | None] = ContextVar("work_files", default=None)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume (time zone, AQE, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Only when it is unset and
    the session runs in local mode is a fresh local folder created and registered;
    on a cluster an unset setting is an error, as a machine-local folder would not
    be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cropstress-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([work_dir(spark), *parts])


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the shared work folder and return
    the table read back.

    Cuts the lineage (later plans scan a few files instead of re-deriving the
    rows) and survives lost executors, unlike a cache. One job, no recomputation.
    """
    path = scratch_path(df.sparkSession, "tables", f"{name}-{uuid.uuid4().hex}")
    if (made := _work_files.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def work_files_removed(spark: SparkSession) -> Iterator[None]:
    """For a job that commits its output: what ``materialize`` writes inside this block is
    removed at its end, also if the job fails. DataFrames that read it end with the block."""
    token = _work_files.set([])
    try:
        yield
    finally:
        for name in _work_files.get():
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _work_files.reset(token)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system Spark reads it from."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
