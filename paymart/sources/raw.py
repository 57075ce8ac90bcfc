"""Reading the raw tables under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paymart.sources.schemas import RAW_SCHEMAS


def table_path(location: str, table: str) -> str:
    """Raw tables are stored one dataset per table, as `<location>/<table>.parquet`."""
    return f"{location.rstrip('/')}/{table}.parquet"


def raw_scan(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one raw table with its fixed schema: declared columns in declared order and
    types, a declared column missing from the files as null, extra columns dropped.
    Values are returned as stored (no trimming, re-casing or zone conversion)."""
    if table not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table {table!r}; expected one of {sorted(RAW_SCHEMAS)}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(location, table))


@dataclass(frozen=True)
class RawTables:
    """The six raw tables of one location, read lazily."""

    smbs: DataFrame
    acquisitions: DataFrame
    rates: DataFrame
    invoices: DataFrame
    events: DataFrame
    reconciliations: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "RawTables":
        return cls(
            smbs=raw_scan(spark, location, "raw_smbs"),
            acquisitions=raw_scan(spark, location, "raw_acquisitions"),
            rates=raw_scan(spark, location, "raw_interchange_rates"),
            invoices=raw_scan(spark, location, "raw_invoices"),
            events=raw_scan(spark, location, "raw_payment_events"),
            reconciliations=raw_scan(spark, location, "raw_reconciliations"),
        )

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "raw_smbs": self.smbs,
            "raw_acquisitions": self.acquisitions,
            "raw_interchange_rates": self.rates,
            "raw_invoices": self.invoices,
            "raw_payment_events": self.events,
            "raw_reconciliations": self.reconciliations,
        }

    def replace(self, **changes: DataFrame) -> "RawTables":
        values = {
            "smbs": self.smbs, "acquisitions": self.acquisitions, "rates": self.rates,
            "invoices": self.invoices, "events": self.events,
            "reconciliations": self.reconciliations,
        }
        values.update(changes)
        return RawTables(**values)
