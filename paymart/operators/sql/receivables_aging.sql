-- needs: fct_invoices
SELECT smb_id, count(*) AS open_invoices,
       CAST(coalesce(sum(invoice_amount), 0) AS DECIMAL(22,2)) AS open_amount,
       CAST(coalesce(sum(invoice_amount) FILTER (WHERE due_date >= DATE '2026-03-31'), 0) AS DECIMAL(22,2)) AS not_due,
       CAST(coalesce(sum(invoice_amount) FILTER (WHERE due_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-30'), 0) AS DECIMAL(22,2)) AS overdue_1_30,
       CAST(coalesce(sum(invoice_amount) FILTER (WHERE due_date BETWEEN DATE '2026-01-30' AND DATE '2026-02-28'), 0) AS DECIMAL(22,2)) AS overdue_31_60,
       CAST(coalesce(sum(invoice_amount) FILTER (WHERE due_date BETWEEN DATE '2025-12-31' AND DATE '2026-01-29'), 0) AS DECIMAL(22,2)) AS overdue_61_90,
       CAST(coalesce(sum(invoice_amount) FILTER (WHERE due_date < DATE '2025-12-31'), 0) AS DECIMAL(22,2)) AS overdue_over_90,
       CAST(coalesce(sum(invoice_amount) FILTER (WHERE due_date IS NULL), 0) AS DECIMAL(22,2)) AS no_due_date
FROM fct_invoices
WHERE invoice_sent_at < TIMESTAMP '2026-03-31' AND (first_captured_at IS NULL OR first_captured_at >= TIMESTAMP '2026-03-31')
GROUP BY smb_id
