-- needs: dim_smb fct_invoices fct_payment_lifecycle mart_smb_cohort_retention mart_virtual_card_lifecycle mart_channel_unit_economics mart_reconciliation_exceptions
SELECT 'dim_date' AS model, CAST(date_diff('day', DATE '2024-10-01', DATE '2027-12-31') + 1 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_smb', count(*) FROM dim_smb
UNION ALL SELECT 'fct_invoices', count(*) FROM fct_invoices
UNION ALL SELECT 'fct_payment_lifecycle', count(*) FROM fct_payment_lifecycle
UNION ALL SELECT 'mart_smb_cohort_retention', count(*) FROM mart_smb_cohort_retention
UNION ALL SELECT 'mart_virtual_card_lifecycle', count(*) FROM mart_virtual_card_lifecycle
UNION ALL SELECT 'mart_channel_unit_economics', count(*) FROM mart_channel_unit_economics
UNION ALL SELECT 'mart_reconciliation_exceptions', count(*) FROM mart_reconciliation_exceptions
