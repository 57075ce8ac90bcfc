-- needs: cohort_month_spine dim_smb fct_invoices
SELECT sp.cohort_month, sp.month_offset AS months_since_enrollment, sp.target_month AS activity_month,
       sp.smbs_enrolled, coalesce(a.active, 0) AS smbs_active,
       CAST(CAST((20000 * CAST(coalesce(a.active, 0) AS HUGEINT) + sp.smbs_enrolled) // (2 * CAST(sp.smbs_enrolled AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS retention_pct
FROM cohort_month_spine sp
LEFT JOIN (
  SELECT s.enrollment_cohort_month AS cohort_month, CAST(date_trunc('month', i.invoice_sent_at) AS DATE) AS m,
         count(DISTINCT s.smb_id) AS active
  FROM dim_smb s JOIN fct_invoices i ON i.smb_id = s.smb_id
  WHERE s.activated_at IS NOT NULL AND i.was_captured
  GROUP BY 1, 2
) a ON a.cohort_month = sp.cohort_month AND a.m = sp.target_month
WHERE sp.target_month <= DATE '2026-03-31'
