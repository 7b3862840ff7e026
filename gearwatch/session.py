"""Session helpers: where jobs keep their tables, checkpoints and scratch data.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job of
this package writes below it, so lost executors or a restarted driver find
their state again.  Only in local mode may the setting be missing; then a
local folder is created and recorded in the session.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
#: File streams skip files much older than the newest one; no file is this old, so late ones are read too.
ANY_FILE_AGE = "36500d"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="gearwatch-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared root; return that folder."""
    root = shared_root(spark)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(f"{root}/dataframe-checkpoints")
        current = sc.getCheckpointDir()
    return current


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/gearwatch-runs/{label}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of one input table inside a folder of Parquet tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, sf_dir: str, name: str):
    """Read one input table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(sf_dir, name))


def spread_small_input(df):
    """Spread a scan that has fewer partitions than the cluster has cores.

    A large table arrives in many file splits and is left alone (no
    shuffle); a small one stored as a single row group would otherwise be
    parsed by one task while the other cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) on the cluster's file system."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling code made itself in this run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def read_saved_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema saved at ``path``, or None if there is none."""
    if not path_exists(spark, path):
        return None
    return T.StructType.fromJson(json.loads("".join(r["value"] for r in spark.read.text(path).collect())))


def save_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Save a schema as JSON text for later runs."""
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def checkpoint_query_id(spark: SparkSession, checkpoint: str) -> str:
    """The persistent id Spark keeps in a streaming checkpoint's metadata file.

    The id stays the same across restarts from one checkpoint and changes
    with a new checkpoint, so it tells a replayed micro-batch from a new
    query's batch with the same number.
    """
    jvm = spark.sparkContext._jvm
    p, fs = _hadoop_path(spark, f"{checkpoint.rstrip('/')}/metadata")
    stream = fs.open(p)
    try:
        text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text.splitlines()[0])["id"]
