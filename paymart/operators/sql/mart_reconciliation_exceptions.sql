-- needs: fct_invoices dim_smb
-- order: hours_since_capture DESC NULLS FIRST, invoice_id
SELECT * FROM (
  SELECT i.invoice_id, i.smb_id, s.business_name, s.industry, s.size_tier, i.invoice_amount,
         i.first_captured_at AS captured_at, i.reconciled_at, i.reconciliation_status, i.amount_received,
         i.source_system,
         CAST(i.amount_received - i.invoice_amount AS DECIMAL(13,2)) AS reconciliation_delta,
         CAST(date_diff('microsecond', i.first_captured_at, i.reconciled_at) AS DOUBLE) / 3600000000 AS hours_to_reconcile,
         CAST(date_diff('microsecond', i.first_captured_at, coalesce(i.reconciled_at, TIMESTAMP '2026-03-31 00:00:00')) AS DOUBLE) / 3600000000 AS hours_since_capture,
         CASE WHEN i.reconciliation_status IS NULL THEN 'no_rec_record'
              WHEN i.reconciliation_status = 'unmatched' THEN 'unmatched'
              WHEN i.reconciliation_status = 'partial' AND abs(i.amount_received - i.invoice_amount) > i.invoice_amount * 0.02 THEN 'partial_large_delta'
              WHEN i.reconciliation_status = 'partial' THEN 'partial_small_delta'
              WHEN date_diff('microsecond', i.first_captured_at, i.reconciled_at) > CAST(96 AS BIGINT) * 3600000000 THEN 'slow_reconciliation'
              ELSE 'ok' END AS exception_type
  FROM fct_invoices i JOIN dim_smb s ON s.smb_id = i.smb_id
  WHERE i.was_captured
) t WHERE exception_type <> 'ok'
