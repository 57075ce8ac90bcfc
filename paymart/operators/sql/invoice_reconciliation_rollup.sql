-- needs: stg_reconciliations
SELECT invoice_id, max(amount_received) AS amount_received,
       max(reconciliation_status) AS reconciliation_status, max(reconciled_at) AS reconciled_at,
       max(source_system) AS source_system
FROM stg_reconciliations
GROUP BY invoice_id
