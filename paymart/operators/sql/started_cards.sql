-- needs: fct_payment_lifecycle
SELECT f.*, i.payer_id, coalesce(f.issued_at, f.reissued_at) AS started_at
FROM fct_payment_lifecycle f LEFT JOIN raw_invoices i ON i.invoice_id = f.invoice_id
WHERE f.virtual_card_id IS NOT NULL
