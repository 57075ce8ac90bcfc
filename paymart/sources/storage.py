"""Where jobs keep what they write: the cluster's shared checkpoint folder.

A session names its shared folder in `spark.checkpoint.dir`.  Jobs read that setting and
write under it.  On a cluster it must be set; a local session without it uses a folder
beneath its warehouse directory.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables, set up on first use."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = _join(warehouse, "_paymart_checkpoints")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def job_location(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for one job over one input, beneath the session's warehouse folder.

    Reruns over the same input land in the same place, in later sessions too, so they replace
    rather than pile up.  (A session's checkpoint folder gets a new name each time.)"""
    digest = hashlib.sha1("|".join(keys).encode("utf-8")).hexdigest()[:16]
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "_paymart", job, digest)


def run_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return _join(shared_root(spark), "paymart", job, "run-" + uuid.uuid4().hex[:12])


def child(location: str, *parts: str) -> str:
    return _join(location, *parts)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """The rows written to a fresh folder and read back, for several uses of one computation.

    Unlike a cache, the copy survives lost executors; it is removed when the session ends."""
    spark = df.sparkSession
    target = _join(run_location(spark, job), "rows")
    df.write.parquet(target)
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(target)
