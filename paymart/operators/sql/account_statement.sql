-- needs: fct_invoices stg_payment_events
SELECT a.smb_id, CAST(m.month AS DATE) AS month,
       CAST(coalesce(sum(i.invoice_amount) FILTER (WHERE i.invoice_sent_at < m.month), 0)
          - coalesce(sum(i.invoice_amount) FILTER (WHERE i.settled_at < m.month), 0) AS DECIMAL(22,2)) AS opening_balance,
       CAST(coalesce(sum(i.invoice_amount) FILTER (WHERE i.invoice_sent_at >= m.month AND i.invoice_sent_at < m.until), 0) AS DECIMAL(22,2)) AS billed,
       CAST(coalesce(sum(i.invoice_amount) FILTER (WHERE i.settled_at >= m.month AND i.settled_at < m.until), 0) AS DECIMAL(22,2)) AS settled,
       CAST(coalesce(sum(i.total_interchange_fee) FILTER (WHERE i.settled_at >= m.month AND i.settled_at < m.until), 0) AS DECIMAL(22,4)) AS interchange_fees,
       CAST(coalesce(sum(i.invoice_amount) FILTER (WHERE i.returned_at >= m.month AND i.returned_at < m.until), 0) AS DECIMAL(22,2)) AS charged_back,
       CAST(coalesce(sum(i.invoice_amount) FILTER (WHERE i.invoice_sent_at < m.until), 0)
          - coalesce(sum(i.invoice_amount) FILTER (WHERE i.settled_at < m.until), 0) AS DECIMAL(22,2)) AS closing_balance
FROM (SELECT smb_id, date_trunc('month', min(invoice_sent_at)) AS first_month
      FROM fct_invoices WHERE invoice_sent_at < TIMESTAMP '2026-03-31' GROUP BY smb_id) a
JOIN (SELECT month, least(month + INTERVAL 1 MONTH, TIMESTAMP '2026-03-31') AS until
      FROM (SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2026-03-01', INTERVAL 1 MONTH)) AS month)) m
  ON m.month >= a.first_month
JOIN (SELECT f.*, CASE WHEN f.first_captured_at IS NOT NULL THEN greatest(f.first_captured_at, f.invoice_sent_at) END AS settled_at, c.returned_at
      FROM fct_invoices f LEFT JOIN (SELECT invoice_id, min(event_ts) AS returned_at FROM stg_payment_events
                                     WHERE event_type = 'chargeback' GROUP BY invoice_id) c ON c.invoice_id = f.invoice_id) i
  ON i.smb_id IS NOT DISTINCT FROM a.smb_id
GROUP BY a.smb_id, m.month
