-- needs:
SELECT invoice_id, smb_id, payer_id, invoice_amount, invoice_sent_at, due_date,
       CAST(date_diff('day', CAST(invoice_sent_at AS DATE), due_date) AS INTEGER) AS net_days
FROM raw_invoices
