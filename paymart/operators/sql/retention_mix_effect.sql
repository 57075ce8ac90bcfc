-- needs: dim_smb account_activity_span
WITH accounts AS (
    SELECT d.enrollment_cohort_month AS cohort_month, d.acquisition_channel, d.size_tier,
           CAST(coalesce(d.enrollment_cohort_month + INTERVAL 3 MONTH BETWEEN s.first_capture_month AND s.last_capture_month, false) AS INTEGER) AS retained
    FROM dim_smb d LEFT JOIN account_activity_span s ON s.smb_id = d.smb_id
    WHERE d.activated_at IS NOT NULL AND d.enrollment_cohort_month + INTERVAL 3 MONTH <= DATE '2026-03-31'
), rated AS (
    SELECT 'acquisition_channel' AS segment_by, cohort_month, retained, avg(retained) OVER (PARTITION BY acquisition_channel) AS usual FROM accounts
    UNION ALL
    SELECT 'size_tier', cohort_month, retained, avg(retained) OVER (PARTITION BY size_tier) FROM accounts
)
SELECT segment_by, cohort_month, count(*) AS accounts, CAST(sum(retained) AS BIGINT) AS retained_accounts,
       100 * avg(retained) AS retention_pct, 100 * avg(usual) AS expected_pct
FROM rated GROUP BY segment_by, cohort_month
