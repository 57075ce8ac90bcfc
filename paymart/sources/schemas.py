"""Fixed schemas of the six raw tables, with the declared keys and text lengths.

The raw tables are never inferred: every reader applies these schemas, so a file that lacks
a column reads it as null and extra columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_smbs": T.StructType([
        T.StructField("smb_id", T.StringType()),
        T.StructField("business_name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("enrolled_at", TS),
        T.StructField("activated_at", TS),
        T.StructField("churned_at", TS),
        T.StructField("size_tier", T.StringType()),
    ]),
    "raw_acquisitions": T.StructType([
        T.StructField("acquisition_id", T.StringType()),
        T.StructField("smb_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("cost_usd", T.DecimalType(10, 2)),
        T.StructField("acquired_at", TS),
    ]),
    "raw_interchange_rates": T.StructType([
        T.StructField("rate_id", T.StringType()),
        T.StructField("card_network", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("rate_bps", T.IntegerType()),
        T.StructField("effective_from", T.DateType()),
    ]),
    "raw_invoices": T.StructType([
        T.StructField("invoice_id", T.StringType()),
        T.StructField("smb_id", T.StringType()),
        T.StructField("payer_id", T.StringType()),
        T.StructField("invoice_amount", T.DecimalType(12, 2)),
        T.StructField("invoice_sent_at", TS),
        T.StructField("due_date", T.DateType()),
    ]),
    "raw_payment_events": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("smb_id", T.StringType()),
        T.StructField("virtual_card_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", TS),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("interchange_fee", T.DecimalType(12, 4)),
        T.StructField("decline_reason", T.StringType()),
        T.StructField("chargeback_reason", T.StringType()),
    ]),
    "raw_reconciliations": T.StructType([
        T.StructField("reconciliation_id", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("payment_amount_received", T.DecimalType(12, 2)),
        T.StructField("reconciled_at", TS),
        T.StructField("reconciliation_status", T.StringType()),
        T.StructField("source_system", T.StringType()),
    ]),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Primary key of each raw table (its first column).
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Columns declared NOT NULL besides the primary keys.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_smbs": ("enrolled_at",),
    "raw_acquisitions": ("acquired_at",),
    "raw_invoices": ("invoice_sent_at",),
    "raw_payment_events": ("event_ts",),
}

# Declared references: (child table, column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("raw_acquisitions", "smb_id", "raw_smbs", "smb_id"),
    ("raw_invoices", "smb_id", "raw_smbs", "smb_id"),
    ("raw_payment_events", "smb_id", "raw_smbs", "smb_id"),
    ("raw_payment_events", "invoice_id", "raw_invoices", "invoice_id"),
    ("raw_reconciliations", "invoice_id", "raw_invoices", "invoice_id"),
)

# Declared maximum text lengths, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "raw_smbs": {"smb_id": 20, "business_name": 200, "industry": 50, "state": 2, "size_tier": 10},
    "raw_acquisitions": {"acquisition_id": 20, "smb_id": 20, "channel": 30, "campaign": 100},
    "raw_interchange_rates": {"rate_id": 20, "card_network": 20, "industry": 50},
    "raw_invoices": {"invoice_id": 20, "smb_id": 20, "payer_id": 20},
    "raw_payment_events": {
        "event_id": 20, "invoice_id": 20, "smb_id": 20, "virtual_card_id": 20,
        "event_type": 20, "decline_reason": 50, "chargeback_reason": 50,
    },
    "raw_reconciliations": {
        "reconciliation_id": 20, "invoice_id": 20,
        "reconciliation_status": 20, "source_system": 20,
    },
}

EVENT_COLUMNS: tuple[str, ...] = tuple(f.name for f in RAW_SCHEMAS["raw_payment_events"].fields)
