-- needs: fct_invoices
SELECT * FROM fct_invoices
