"""The payment-event stream and the change log that streaming jobs publish into.

Streaming jobs keep their running aggregates in Spark's state store (checkpointed, so they
survive restarts and executor loss) and emit, per micro-batch, the keys whose aggregate
changed.  Those rows are written to `<table>/log/batch_id=<n>`; a replayed batch overwrites
its own folder, so replays never duplicate.  Readers take the newest row per key.
`compact_change_log` folds the log into a committed snapshot; readers then combine the
snapshot with the newer log batches only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException

from paymart.session import STREAMING_STATE
from paymart.sources.schemas import RAW_SCHEMAS
from paymart.sources.sinks import committed_version, read_version, store_model

def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw payment events arriving as Parquet files under `path`, under the fixed schema."""
    return raw_stream(spark, "raw_payment_events", path, max_files_per_trigger)


def raw_stream(spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of any raw table arriving as Parquet files under `path`, under its fixed schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def log_path(table: str) -> str:
    return f"{table.rstrip('/')}/log"


def publish_changes(table: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending a micro-batch's changed rows to `table`'s log."""

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{log_path(table)}/batch_id={batch_id}")

    return write


def start_stream(spark: SparkSession, writer: DataStreamWriter, available_now: bool = True) -> StreamingQuery:
    """Start a query whose state is kept on disk, also in a session that was not set up for it.

    A query takes over the session's settings as it starts; those that the session sets
    itself count, and the others are unset again afterwards."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    added = [key for key in STREAMING_STATE if spark.conf.get(key, None) is None]
    for key in added:
        spark.conf.set(key, STREAMING_STATE[key])
    try:
        return writer.start()
    finally:
        for key in added:
            spark.conf.unset(key)


def run_update_stream(aggregated: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start an update-mode query that publishes changed aggregates into `table`."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(publish_changes(table))
        .option("checkpointLocation", checkpoint)
    )
    return start_stream(aggregated.sparkSession, writer, available_now)


def snapshot_path(table: str) -> str:
    return f"{table.rstrip('/')}/snapshot"


def _log_and_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """Log rows newer than the committed snapshot, together with the snapshot's rows."""
    try:
        log = spark.read.parquet(log_path(table))
    except AnalysisException:
        log = None
    version = committed_version(spark, snapshot_path(table))
    if version is None:
        return log
    snapshot = read_version(spark, snapshot_path(table), version)
    covered = snapshot.agg(F.max("batch_id")).first()[0]
    if log is None:
        return snapshot
    if covered is not None:
        # Partition pruning skips every log folder the snapshot already covers.
        log = log.filter(F.col("batch_id") > F.lit(covered))
    return snapshot.unionByName(log.select(*snapshot.columns))


def _newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    if not any(isinstance(rows.schema[c].dataType, T.StringType) for c in values):
        # Values of fixed width, each on its own, are aggregated without sorting the rows.
        return rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values], F.max("batch_id").alias("batch_id"))
    newest = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("__row")
    return rows.groupBy(*keys).agg(newest).select(*keys, "__row.*")


def latest_rows(spark: SparkSession, table: str, keys: Sequence[str], schema) -> DataFrame:
    """The newest published row per key (null keys form their own key).  Reduces the
    snapshot and the newer log with a grouped max_by, which partially aggregates before
    the shuffle."""
    rows = _log_and_snapshot(spark, table)
    if rows is None:
        return spark.createDataFrame([], schema)
    return _newest(rows, keys).drop("batch_id")


def compact_change_log(spark: SparkSession, table: str, keys: Sequence[str]) -> int:
    """Store the newest row per key as a committed snapshot, so readers scan one row per
    key plus the log batches published after it.  Safe while the stream keeps running:
    the snapshot covers only batches it read, and newer batches stay in the log.  Returns
    the number of keys in the snapshot."""
    rows = _log_and_snapshot(spark, table)
    if rows is None:
        return 0
    return store_model(_newest(rows, keys), snapshot_path(table))[1]
