-- needs: cohort_month_spine account_activity_span
SELECT cohort_month, month_offset AS months_since_enrollment, target_month AS activity_month,
       smbs_enrolled, shown AS smbs_active,
       CAST(CAST((20000 * CAST(shown AS HUGEINT) + smbs_enrolled) // (2 * CAST(smbs_enrolled AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) AS retention_pct
FROM (
  SELECT sp.*,
         CASE WHEN sp.month_offset = 0 THEN sp.smbs_enrolled ELSE
           (SELECT count(*) FROM account_activity_span a WHERE a.cohort_month = sp.cohort_month
              AND a.first_capture_month <= sp.target_month AND a.last_capture_month >= sp.target_month) END AS shown,
         (SELECT count(*) FROM account_activity_span a WHERE a.cohort_month = sp.cohort_month
              AND a.first_capture_month <= sp.target_month AND a.last_capture_month >= sp.target_month) AS active,
         (SELECT count(*) FROM account_activity_span a WHERE a.cohort_month = sp.cohort_month
              AND a.first_capture_month <= sp.target_month) AS started
  FROM cohort_month_spine sp WHERE sp.target_month <= DATE '2026-03-31'
) x
WHERE month_offset = 0 OR active > 0 OR started = 0
