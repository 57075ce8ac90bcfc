-- needs: dim_smb fct_invoices
SELECT s.smb_id, s.enrollment_cohort_month AS cohort_month,
       CAST(min(date_trunc('month', i.invoice_sent_at)) AS DATE) AS first_capture_month,
       CAST(max(date_trunc('month', i.invoice_sent_at)) AS DATE) AS last_capture_month
FROM dim_smb s JOIN fct_invoices i ON i.smb_id = s.smb_id
WHERE s.activated_at IS NOT NULL AND i.was_captured
GROUP BY s.smb_id, s.enrollment_cohort_month
