-- needs: dim_smb
SELECT acquisition_channel AS channel, enrollment_cohort_month AS cohort_month,
       count(*) AS smbs_acquired, count(activated_at) AS activated_smbs, count(churned_at) AS churned_smbs,
       CAST(sum(cac_usd) AS DECIMAL(20,2)) AS total_cac,
       CASE WHEN count(cac_usd) > 0 THEN CAST(CAST(sign(sum(CAST(cac_usd * 100 AS HUGEINT))) * ((2 * 10000 * abs(sum(CAST(cac_usd * 100 AS HUGEINT))) + count(cac_usd)) // (2 * CAST(count(cac_usd) AS HUGEINT))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6)) END AS avg_cac_per_smb
FROM dim_smb WHERE acquisition_channel IS NOT NULL
GROUP BY acquisition_channel, enrollment_cohort_month
