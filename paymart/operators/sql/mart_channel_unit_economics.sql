-- needs: dim_smb account_revenue
SELECT channel, cohort_month, smbs_acquired, activated_smbs, churned_smbs,
       CAST(CAST((20000 * CAST(activated_smbs AS HUGEINT) + smbs_acquired) // (2 * CAST(smbs_acquired AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS activation_rate_pct,
       total_cac,
       CASE WHEN cac_n > 0 THEN CAST(CAST(sign(c2) * ((2 * abs(c2) + cac_n) // (2 * cac_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_cac_per_smb,
       total_gmv,
       CAST(CAST(sign(r4) * ((2 * abs(r4) + 100) // 200) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS total_revenue,
       CASE WHEN a > 0 THEN CAST(CAST(sign(r4) * ((2 * abs(r4) + 100 * a) // (200 * a)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) END AS revenue_per_activated_smb,
       CASE WHEN a = 0 THEN NULL
            WHEN first_smaller THEN CAST(CAST(sign(720 * r4) * sign(d) * ((2 * abs(720 * r4) + 100 * a * abs(d)) // (200 * a * abs(d))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))
            ELSE CAST(CAST(sign(r4) * ((2 * abs(2 * r4) + 100 * a) // (200 * a)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) END AS ltv_estimate,
       CASE WHEN a = 0 OR c2 IS NULL OR c2 = 0 THEN NULL
            WHEN first_smaller THEN CAST(CAST(sign(720 * r4 * cac_n) * sign(d) * sign(c2) * ((2 * abs(720 * r4 * cac_n) + a * abs(d) * abs(c2)) // (2 * a * abs(d) * abs(c2))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2))
            ELSE CAST(CAST(sign(r4) * sign(c2) * ((2 * abs(2 * r4 * cac_n) + a * abs(c2)) // (2 * a * abs(c2))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) END AS ltv_cac_ratio,
       CAST(CAST(sign(d) * ((2 * abs(d) + 3) // 6) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(6,1)) AS months_observed
FROM (
  SELECT *, d <> 0 AND sign(720 * r4 - 2 * r4 * d) * sign(d) < 0 AS first_smaller
  FROM (
    SELECT s.acquisition_channel AS channel, s.enrollment_cohort_month AS cohort_month,
           count(*) AS smbs_acquired, count(s.activated_at) AS activated_smbs, count(s.churned_at) AS churned_smbs,
           CAST(sum(s.cac_usd) AS DECIMAL(20,2)) AS total_cac,
           CAST(count(s.cac_usd) AS HUGEINT) AS cac_n,
           CAST(sum(CAST(s.cac_usd * 100 AS HUGEINT)) AS HUGEINT) AS c2,
           CAST(sum(coalesce(r.gmv, 0)) AS DECIMAL(22,2)) AS total_gmv,
           CAST(sum(CAST(coalesce(r.revenue, 0) * 10000 AS HUGEINT)) AS HUGEINT) AS r4,
           CAST(count(s.activated_at) AS HUGEINT) AS a,
           CAST(date_diff('day', s.enrollment_cohort_month, DATE '2026-03-31') AS HUGEINT) AS d
    FROM dim_smb s LEFT JOIN account_revenue r ON r.smb_id = s.smb_id
    WHERE s.acquisition_channel IS NOT NULL
    GROUP BY s.acquisition_channel, s.enrollment_cohort_month
  ) x
) y
