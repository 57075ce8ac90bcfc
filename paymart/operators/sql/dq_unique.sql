-- needs:
SELECT 'raw_smbs' AS table_name, smb_id AS key_value, count(*) AS occurrences FROM raw_smbs GROUP BY smb_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_payment_events', event_id, count(*) FROM raw_payment_events GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_invoices', invoice_id, count(*) FROM raw_invoices GROUP BY invoice_id HAVING count(*) > 1
