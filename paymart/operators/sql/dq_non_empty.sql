-- needs:
SELECT 'raw_smbs' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM raw_smbs
UNION ALL SELECT 'raw_acquisitions', count(*), count(*) > 0 FROM raw_acquisitions
UNION ALL SELECT 'raw_interchange_rates', count(*), count(*) > 0 FROM raw_interchange_rates
UNION ALL SELECT 'raw_invoices', count(*), count(*) > 0 FROM raw_invoices
UNION ALL SELECT 'raw_payment_events', count(*), count(*) > 0 FROM raw_payment_events
UNION ALL SELECT 'raw_reconciliations', count(*), count(*) > 0 FROM raw_reconciliations
