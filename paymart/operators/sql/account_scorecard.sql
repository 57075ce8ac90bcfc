-- needs: stg_smbs fct_invoices account_revenue fct_payment_lifecycle mart_reconciliation_exceptions
SELECT s.smb_id, s.smb_status,
       coalesce(i.invoices, 0) AS invoices, coalesce(i.captured_invoices, 0) AS captured_invoices,
       CAST(coalesce(r.gmv, 0) AS DECIMAL(22,2)) AS gmv, CAST(coalesce(r.revenue, 0) AS DECIMAL(22,4)) AS revenue,
       coalesce(c.cards, 0) AS cards, coalesce(c.first_time_successes, 0) AS first_time_successes,
       coalesce(x.exception_invoices, 0) AS exception_invoices
FROM (SELECT smb_id, min(smb_status) AS smb_status FROM stg_smbs GROUP BY smb_id) s
LEFT JOIN (SELECT smb_id, count(*) AS invoices, count(*) FILTER (WHERE was_captured) AS captured_invoices FROM fct_invoices GROUP BY smb_id) i ON i.smb_id = s.smb_id
LEFT JOIN account_revenue r ON r.smb_id = s.smb_id
LEFT JOIN (SELECT smb_id, count(*) AS cards, count(*) FILTER (WHERE was_first_time_success) AS first_time_successes FROM fct_payment_lifecycle GROUP BY smb_id) c ON c.smb_id = s.smb_id
LEFT JOIN (SELECT smb_id, count(DISTINCT invoice_id) AS exception_invoices FROM mart_reconciliation_exceptions GROUP BY smb_id) x ON x.smb_id = s.smb_id
