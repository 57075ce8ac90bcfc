-- needs: fct_invoices
SELECT smb_id, CAST(sum(invoice_amount) FILTER (WHERE was_captured) AS DECIMAL(22,2)) AS gmv,
       CAST(sum(total_interchange_fee) AS DECIMAL(22,4)) AS revenue
FROM fct_invoices GROUP BY smb_id
