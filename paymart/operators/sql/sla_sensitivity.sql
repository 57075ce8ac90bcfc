-- needs: fct_invoices dim_smb
SELECT CAST(h.sla_hours AS INTEGER) AS sla_hours,
       count(t.invoice_id) FILTER (WHERE t.kind IS NOT NULL) AS exceptions,
       count(t.invoice_id) FILTER (WHERE t.kind = 'slow_reconciliation') AS slow_exceptions
FROM (SELECT 48 AS sla_hours UNION ALL SELECT 96) h
LEFT JOIN (
  SELECT h2.sla_hours, i.invoice_id,
         CASE WHEN i.reconciliation_status IS NULL THEN 'no_rec_record'
              WHEN i.reconciliation_status = 'unmatched' THEN 'unmatched'
              WHEN i.reconciliation_status = 'partial' THEN 'partial'
              WHEN date_diff('microsecond', i.first_captured_at, i.reconciled_at) > CAST(h2.sla_hours AS BIGINT) * 3600000000 THEN 'slow_reconciliation'
              END AS kind
  FROM fct_invoices i JOIN dim_smb s ON s.smb_id = i.smb_id
  CROSS JOIN (SELECT 48 AS sla_hours UNION ALL SELECT 96) h2
  WHERE i.was_captured
) t ON t.sla_hours = h.sla_hours
GROUP BY h.sla_hours
