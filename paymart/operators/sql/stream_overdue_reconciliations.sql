-- needs: stg_payment_events stg_reconciliations
SELECT c.invoice_id, c.captured_at, c.captured_amount, c.captured_at + INTERVAL 96 HOUR AS due_at, min(r.reconciled_at) AS reconciled_at
FROM (SELECT invoice_id, min(event_ts) AS captured_at, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS captured_amount
      FROM stg_payment_events WHERE event_type = 'captured' AND invoice_id IS NOT NULL GROUP BY invoice_id) c
LEFT JOIN stg_reconciliations r ON r.invoice_id = c.invoice_id
WHERE c.captured_at + INTERVAL 96 HOUR < TIMESTAMP '2026-03-31'
GROUP BY c.invoice_id, c.captured_at, c.captured_amount
HAVING count(*) FILTER (WHERE r.invoice_id IS NOT NULL AND (r.reconciled_at IS NULL OR r.reconciled_at <= c.captured_at + INTERVAL 96 HOUR)) = 0
