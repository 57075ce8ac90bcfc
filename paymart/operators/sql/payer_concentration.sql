-- needs: fct_invoices
SELECT payer_id, invoices, captured_amount,
       100.0 * invoices / nullif(total_invoices, 0) AS invoice_share_pct,
       100.0 * CAST(captured_amount AS DOUBLE) / nullif(CAST(total_captured AS DOUBLE), 0) AS captured_share_pct,
       rank() OVER (ORDER BY invoices DESC) AS payer_rank,
       100.0 * CAST(sum(invoices) OVER (ORDER BY invoices DESC) AS DOUBLE) / nullif(total_invoices, 0) AS cumulative_invoice_share_pct,
       100.0 * CAST(sum(captured_amount) OVER (ORDER BY invoices DESC) AS DOUBLE) / nullif(CAST(total_captured AS DOUBLE), 0) AS cumulative_captured_share_pct
FROM (SELECT payer_id, count(*) AS invoices,
             CAST(coalesce(sum(invoice_amount) FILTER (WHERE was_captured), 0) AS DECIMAL(22,2)) AS captured_amount
      FROM fct_invoices WHERE payer_id IS NOT NULL GROUP BY payer_id) p
CROSS JOIN (SELECT count(*) AS total_invoices, sum(invoice_amount) FILTER (WHERE was_captured) AS total_captured FROM fct_invoices) t
