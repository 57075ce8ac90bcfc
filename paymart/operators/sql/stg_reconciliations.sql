-- needs:
SELECT reconciliation_id, invoice_id, payment_amount_received AS amount_received, reconciled_at,
       lower(reconciliation_status) AS reconciliation_status, lower(source_system) AS source_system
FROM raw_reconciliations
