-- needs:
SELECT invoice_id, smb_id, payer_id, invoice_amount, invoice_sent_at, due_date FROM raw_invoices
