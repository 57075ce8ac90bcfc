-- needs: fct_invoices dim_smb
SELECT f.invoice_month, f.invoice_outcome, d.size_tier,
       count(*) AS invoices, sum(f.invoice_amount) AS invoice_amount
FROM fct_invoices f JOIN dim_smb d ON d.smb_id = f.smb_id
GROUP BY f.invoice_month, f.invoice_outcome, d.size_tier
