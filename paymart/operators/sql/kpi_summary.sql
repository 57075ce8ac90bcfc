-- needs: stg_smbs fct_payment_lifecycle fct_invoices mart_reconciliation_exceptions
SELECT
  (SELECT CAST(CAST((2000 * CAST(count(activated_at) AS HUGEINT) + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) FROM stg_smbs HAVING count(*) > 0) AS activation_rate_pct,
  (SELECT CAST(CAST((2000 * CAST(count(*) FILTER (WHERE was_first_time_success) AS HUGEINT) + count(*) FILTER (WHERE NOT is_reissued_vc)) // (2 * CAST(count(*) FILTER (WHERE NOT is_reissued_vc) AS HUGEINT)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1))
     FROM fct_payment_lifecycle WHERE coalesce(issued_at, reissued_at) IS NOT NULL HAVING count(*) FILTER (WHERE NOT is_reissued_vc) > 0) AS first_time_success_pct,
  (SELECT CAST(quantile_cont(days_to_cash, 0.5) AS DECIMAL(8,1)) FROM fct_invoices) AS median_days_to_cash,
  (SELECT count(*) FROM mart_reconciliation_exceptions) AS exceptions,
  (SELECT CAST(CAST((2000 * CAST((SELECT count(*) FROM mart_reconciliation_exceptions) AS HUGEINT) + count(*)) // (2 * CAST(count(*) AS HUGEINT)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1))
     FROM fct_invoices WHERE was_captured HAVING count(*) > 0) AS exception_share_pct
