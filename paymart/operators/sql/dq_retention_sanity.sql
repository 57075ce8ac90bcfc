-- needs: retention_point_in_time
SELECT a.cohort_month, a.retention_pct AS pct_0, b.retention_pct AS pct_1
FROM retention_point_in_time a JOIN retention_point_in_time b
  ON b.cohort_month = a.cohort_month AND a.months_since_enrollment = 0 AND b.months_since_enrollment = 1
WHERE b.retention_pct > a.retention_pct
