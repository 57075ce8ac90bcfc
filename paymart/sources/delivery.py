"""Loading a full delivery of the six raw tables under their declared constraints.

Tables are checked from parents to children, so a rejected account takes its acquisitions and
invoices with it, and an invoice its events and reconciliations.  Each table is written
once, partitioned by what became of its rows; one commit marker then makes all six current together.
A load that stops part-way leaves the previous delivery in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.functions.copies import SHARED, mark_shared
from paymart.sources.raw import RawTables
from paymart.sources.schemas import MAX_LENGTHS, PRIMARY_KEYS, RAW_SCHEMAS, REQUIRED_COLUMNS
from paymart.sources.sinks import commit, committed_version, new_version, version_path
from paymart.sources.storage import written_once

#: The reference that must name a loaded row of another table, and the order of loading.
PARENTS: dict[str, tuple[str, str] | None] = {
    "raw_smbs": None,
    "raw_interchange_rates": None,
    "raw_acquisitions": ("smb_id", "raw_smbs"),
    "raw_invoices": ("smb_id", "raw_smbs"),
    "raw_payment_events": ("invoice_id", "raw_invoices"),
    "raw_reconciliations": ("invoice_id", "raw_invoices"),
}
LOADED, INVALID, UNRESOLVED = "loaded", "invalid", "unresolved"


def _broken_rule(table: str) -> Column:
    """The first rule that a row breaks by itself, or null."""
    key = PRIMARY_KEYS[table]
    nulls = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in (key, *REQUIRED_COLUMNS.get(table, ()))]
    lengths = [F.when(F.char_length(c) > n, F.lit(f"{c} is longer than {n}")) for c, n in MAX_LENGTHS[table].items()]
    return F.coalesce(*nulls, *lengths)


def check_table(table: str, rows: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """Each distinct row with its number of `copies`, its `status` and, when rejected, a `reason`.

    `parents` holds the loaded keys of the table that this one refers to, once each.
    """
    key, columns = PRIMARY_KEYS[table], RAW_SCHEMAS[table].fieldNames()
    marked = mark_shared(rows.select(*columns), key)
    # Rows that stand alone under their key need no comparison, and so no shuffle.
    alone = marked.filter(~F.col(SHARED)).select(*columns, F.lit(1).cast("long").alias("copies"), F.lit(None).cast("long").alias("versions"))
    distinct = marked.filter(SHARED).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    shared = distinct.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    # A shuffle of their own lets the join split a key that very many rows share.
    shared = shared.filter("versions > 1").repartition(key, "versions")
    broken = F.coalesce(_broken_rule(table), F.when(F.col("versions").isNotNull(), F.lit(f"{key} has differing rows")))
    checked = alone.unionByName(distinct.join(shared, key, "left")).withColumn("broken", broken)
    missing = F.lit(None).cast("string")
    if parents is not None:
        reference, parent = PARENTS[table]
        known = parents.select(F.col(PRIMARY_KEYS[parent]).alias(reference))
        # Only the references are shuffled to find those that name nothing, not the rows.
        unknown = written_once(rows.select(reference).distinct().join(known, reference, "left_anti"), "unknown_references")
        checked = checked.join(unknown.filter(F.col(reference).isNotNull()).withColumn("unknown", F.lit(True)), reference, "left")
        missing = F.when(F.col("unknown").isNotNull(), F.lit(f"{reference} is not in {parent}"))
    status = F.when(F.col("broken").isNotNull(), F.lit(INVALID)).when(missing.isNotNull(), F.lit(UNRESOLVED)).otherwise(F.lit(LOADED))
    return checked.select(*columns, "copies", F.coalesce("broken", missing).alias("reason"), status.alias("status"))


def _stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A checked table as stored; `status` is its partition column."""
    schema = T.StructType([*RAW_SCHEMAS[table].fields, T.StructField("copies", T.LongType()),
                           T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(f"{folder}/{table}")


def _counts(table: str, checked: DataFrame) -> DataFrame:
    rows = lambda status: F.count_if(F.col("status") == status)
    return checked.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("received_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
        rows(INVALID).alias("invalid_rows"), rows(UNRESOLVED).alias("unresolved_rows"), rows(LOADED).alias("loaded_rows"),
    )


def load_delivery(spark: SparkSession, delivery: RawTables, location: str) -> DataFrame:
    """Replace the tables stored at `location` by a delivery's; returns one row of counts per table.

    A row loads unchanged when its key and required times are set, no differing row has its
    key, no text is too long, and its reference, if any, names a loaded row.  Identical rows count once.
    """
    version = new_version()
    folder = version_path(location, version)
    tables = delivery.as_dict()
    for table, parent in PARENTS.items():
        loaded = None if parent is None else _stored(spark, folder, parent[1]).filter(F.col("status") == LOADED)
        check_table(table, tables[table], loaded).write.partitionBy("status").parquet(f"{folder}/{table}")
    commit(spark, location, version)
    return reduce(DataFrame.unionByName, [_counts(t, _stored(spark, folder, t)) for t in RAW_SCHEMAS])


def _current(spark: SparkSession, location: str) -> str:
    version = committed_version(spark, location)
    if version is None:
        raise FileNotFoundError(f"no delivery loaded at {location}")
    return version_path(location, version)


def loaded_tables(spark: SparkSession, location: str) -> RawTables:
    """The raw tables of the delivery loaded last."""
    folder = _current(spark, location)
    smbs, acquisitions, rates, invoices, events, reconciliations = (
        _stored(spark, folder, t).filter(F.col("status") == LOADED).select(*RAW_SCHEMAS[t].fieldNames()) for t in RAW_SCHEMAS)
    return RawTables(smbs, acquisitions, rates, invoices, events, reconciliations)


def rejected_rows(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The quarantine of the delivery loaded last: a table's rejected rows, each with its reason."""
    return _stored(spark, _current(spark, location), table).filter(F.col("status") != LOADED)
