-- needs:
SELECT invoice_id, invoice_amount FROM raw_invoices WHERE invoice_amount <= 0
