-- needs: dim_smb fct_invoices
WITH accounts AS (
    SELECT row_number() OVER () AS account, smb_id, acquisition_channel, enrollment_cohort_month, cac_usd, acquired_at
    FROM dim_smb WHERE acquisition_channel IS NOT NULL AND cac_usd IS NOT NULL
), running AS (
    SELECT a.account, a.cac_usd, i.first_captured_at,
           sum(i.total_interchange_fee) OVER (PARTITION BY a.account ORDER BY i.first_captured_at) AS revenue
    FROM accounts a JOIN fct_invoices i ON i.smb_id = a.smb_id
    WHERE i.first_captured_at IS NOT NULL
), reached AS (
    SELECT account, min(first_captured_at) AS reached_at FROM running WHERE revenue >= cac_usd GROUP BY account
), paid AS (
    SELECT a.*, CASE WHEN cac_usd <= 0 THEN acquired_at ELSE reached_at END AS paid_at
    FROM accounts a LEFT JOIN reached USING (account)
)
SELECT acquisition_channel AS channel, enrollment_cohort_month AS cohort_month, count(*) AS accounts,
       count(paid_at) AS paid_back_accounts,
       CAST(round(CAST(count(paid_at) * 100 AS DECIMAL(18,0)) / count(*), 2) AS DECIMAL(5,2)) AS paid_back_pct,
       CAST(median(date_diff('day', CAST(acquired_at AS DATE), CAST(paid_at AS DATE))) AS DECIMAL(10,1)) AS median_days_to_payback
FROM paid GROUP BY acquisition_channel, enrollment_cohort_month
