"""The account dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.exprs import days_between, month_start
from paymart.operators.staging import stg_acquisitions, stg_smbs


def _today(today: dt.date | str | None):
    return F.current_date() if today is None else F.lit(str(today)).cast("date")


def dim_smb(raw_smbs: DataFrame, raw_acquisitions: DataFrame,
            today: dt.date | str | None = None) -> DataFrame:
    """Each staged account with its acquisition record (one row per record; an account
    without one keeps a single row with null acquisition columns), calendar-day counts and
    the enrollment cohort month.  Tenure runs to churn, else to `today` (the run date by
    default).  An account with two records appears twice; `dq_schema_contract` reports it.
    """
    smbs = stg_smbs(raw_smbs)
    acq = stg_acquisitions(raw_acquisitions).select(
        "smb_id",
        F.col("channel").alias("acquisition_channel"),
        F.col("campaign").alias("acquisition_campaign"),
        "cac_usd",
        "acquired_at",
    )
    joined = smbs.join(acq, "smb_id", "left")
    return joined.select(
        "smb_id",
        "business_name",
        "industry",
        "state_code",
        "size_tier",
        "enrolled_at",
        "activated_at",
        "churned_at",
        "smb_status",
        "acquisition_channel",
        "acquisition_campaign",
        "cac_usd",
        "acquired_at",
        days_between("acquired_at", "enrolled_at").alias("days_acquisition_to_enroll"),
        days_between("enrolled_at", "activated_at").alias("days_enroll_to_activate"),
        F.datediff(
            F.coalesce(F.to_date("churned_at"), _today(today)), F.to_date("enrolled_at")
        ).alias("tenure_days"),
        month_start("enrolled_at").alias("enrollment_cohort_month"),
    )
