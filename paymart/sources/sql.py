"""Ad hoc SQL over the raw tables and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_models(spark: SparkSession, models: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run `statement`.
    Views are lazy, so Catalyst still prunes columns and pushes filters to the scans."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
