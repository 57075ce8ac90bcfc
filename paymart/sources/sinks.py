"""Storing tables.

Models are replaced atomically with plain Parquet: each write goes to a new version folder,
and only after it succeeds is an empty file named for the version put beside it, as its commit
marker.  Readers take the newest committed version, so they see either the complete old copy or
the complete new one, and a write that stopped part-way is ignored.

A process that replaces a model again and again keeps the newest COPIES of its own; the older
ones go, so that running readers of the last few still finish.  Copies from other processes are
never touched.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_COMMITS = "_commits"
_VERSIONS = "versions"
#: How many copies of one model a process leaves behind, the current one included.
COPIES = 3
_written: dict[str, list[str]] = {}


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path as it wants it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def new_version() -> str:
    # Sortable by time; the random tail keeps two writers in one millisecond apart.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def materialize_model(df: DataFrame, location: str) -> str:
    """Replace the model stored at `location` with the rows of `df`, all at once.
    Returns the committed version."""
    return store_model(df, location)[0]


def store_model(df: DataFrame, location: str) -> tuple[str, int]:
    """Like `materialize_model`, and also returns the number of rows written, counted while
    writing (no second pass over the data)."""
    spark = df.sparkSession
    version = new_version()
    base = location.rstrip("/")
    observed = Observation(f"rows_{version}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(
        version_path(base, version))
    rows = int(observed.get["rows"])
    commit(spark, base, version)
    return version, rows


def version_path(location: str, version: str) -> str:
    return f"{location.rstrip('/')}/{_VERSIONS}/{version}"


def commit(spark: SparkSession, location: str, version: str) -> None:
    """Make a completely written version the current one, and drop this process's oldest ones."""
    base = location.rstrip("/")
    files, marker = _files(spark, f"{base}/{_COMMITS}/{version}")
    files.create(marker, False).close()
    own = _written.setdefault(base, [])
    own.append(version)
    while len(own) > COPIES:
        oldest = own.pop(0)
        # The marker goes first: without it, nobody starts to read the copy.
        for path in (f"{base}/{_COMMITS}/{oldest}", version_path(base, oldest)):
            files.delete(_files(spark, path)[1], True)


def read_version(spark: SparkSession, location: str, version: str) -> DataFrame:
    """One committed version of the model at `location`."""
    return spark.read.parquet(version_path(location, version))


def committed_version(spark: SparkSession, location: str) -> str | None:
    """The newest committed version at `location`, or None when nothing is committed."""
    files, folder = _files(spark, f"{location.rstrip('/')}/{_COMMITS}")
    if not files.exists(folder):
        return None
    return max((status.getPath().getName() for status in files.listStatus(folder)), default=None)


def read_model(spark: SparkSession, location: str) -> DataFrame:
    """The newest committed copy of the model stored at `location`."""
    version = committed_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no committed model at {location}")
    return spark.read.parquet(version_path(location, version))


def has_model(spark: SparkSession, location: str) -> bool:
    return committed_version(spark, location) is not None


def _aligned(df: DataFrame, schema: T.StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def bulk_append(df: DataFrame, location: str, columns: Sequence[str] | None = None,
                schema: T.StructType | None = None) -> None:
    """Append rows to the Parquet table at `location`, matching columns by name.
    Target columns missing from the input become null; no row is changed or removed.
    An empty input leaves the table unchanged."""
    spark = df.sparkSession
    if schema is None:
        try:
            schema = spark.read.parquet(location).schema
        except AnalysisException:
            schema = df.select(*(columns or df.columns)).schema
    # Files always carry every column of the table: readers take its schema from any one file.
    aligned = _aligned(df if columns is None else df.select(*columns), schema)
    if aligned.isEmpty():
        return
    aligned.write.mode("append").parquet(location)


def clustered_write(df: DataFrame, table: str, location: str, partition_by: str | None = "event_month",
                    partition_expr=None, bucket_by: str = "invoice_id", buckets: int = 16,
                    sort_by: str = "event_ts") -> DataFrame:
    """Store `df` laid out by its filter and join keys: partitioned by `partition_by`
    (computed from `partition_expr`, e.g. the event month), bucketed by `bucket_by` and
    sorted by `sort_by` within buckets, as catalog table `table` at `location`.  Later
    joins and aggregations on the bucket key read it without a shuffle.  Returns the stored
    rows with the input's columns (the layout column is not returned)."""
    spark = df.sparkSession
    columns = df.columns
    laid_out = df if partition_expr is None else df.withColumn(partition_by, partition_expr)
    # One task, and so one file, for each bucket of each partition.
    bucket = F.pmod(F.hash(bucket_by), F.lit(buckets))
    laid_out = laid_out.repartition(*([partition_by] if partition_by is not None else []), bucket)
    writer = laid_out.write.mode("overwrite").option("path", location).format("parquet")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    writer.bucketBy(buckets, bucket_by).sortBy(sort_by).saveAsTable(table)
    return spark.table(table).select(*columns)
