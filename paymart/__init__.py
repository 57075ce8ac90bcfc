"""Invoice and virtual-card payments warehouse on Spark.

Raw account, acquisition, rate, invoice, payment-event and reconciliation tables are staged,
modelled into a calendar, an account dimension, an invoice fact and a card fact, and rolled
up into four marts and the reports drawn from them.  Data-quality checks and repairs run on
the raw tables.  Every step is a DataFrame transformation; nothing is collected to the
Spark driver except small summaries.
"""

__version__ = "0.1.0"
