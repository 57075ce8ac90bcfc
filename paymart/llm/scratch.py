"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: when an executor is lost, later steps reread the table
instead of repeating the work before it, and every reader sees the same rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings while a table is written: shuffle files go at once, and Python gets long texts a few at a time.
_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a temporary folder."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not conf.get("spark.master", "").split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="paymart-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


class Scratch:
    """Writes tables for one run of an operator and removes those no longer needed.

    Tables that are still there when Spark ends are removed then.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        path = spark._jvm.org.apache.hadoop.fs.Path(self.root)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Store the rows and return them as a table read back; the shuffle files go at once."""
        before = {key: self.spark.conf.get(key, None) for key in _WRITING}
        try:
            for key, value in _WRITING.items():
                self.spark.conf.set(key, value)
            df.write.option("compression", "zstd").parquet(f"{self.root}/{table}")
        finally:
            for key, value in before.items():
                self.spark.conf.unset(key) if value is None else self.spark.conf.set(key, value)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{table}")

    def drop(self, *tables: str) -> None:
        """Remove tables that this object wrote."""
        for table in tables:
            self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}"), True)
