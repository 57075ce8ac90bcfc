"""Session settings the jobs are written for.

`configure` applies them to an existing session without overriding anything the
cluster already set; `local_session` builds a small local session for development.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Streaming state (one entry for each card, invoice or event ID ever seen) is kept on disk by
# RocksDB, so that it may outgrow an executor's memory.  All stores of an executor share one
# bounded cache, and a micro-batch saves only what it changed.
STREAMING_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1000",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Adaptive execution re-plans joins at run time, splits skewed join partitions (a very
# large account or a null key) and coalesces small shuffle partitions.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    **STREAMING_STATE,
}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "paymart",
                  warehouse_dir: str | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # Checkpoints go once nothing refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    # A shared checkpoint folder named by the cluster wins; `checkpoint_dir` only fills
    # the gap when none is set.
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir() \
            and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
