-- needs:
SELECT 'events_to_invoices' AS relation, e.event_id AS child_id, e.invoice_id AS missing_key
FROM raw_payment_events e WHERE NOT EXISTS (SELECT 1 FROM raw_invoices i WHERE i.invoice_id = e.invoice_id)
UNION ALL
SELECT 'invoices_to_smbs', i.invoice_id, i.smb_id
FROM raw_invoices i WHERE NOT EXISTS (SELECT 1 FROM raw_smbs s WHERE s.smb_id = i.smb_id)
