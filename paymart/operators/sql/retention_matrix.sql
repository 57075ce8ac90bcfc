-- needs: mart_smb_cohort_retention
SELECT cohort_month,
       max(CASE WHEN months_since_enrollment = 0 THEN retention_pct END) AS offset_0,
       max(CASE WHEN months_since_enrollment = 1 THEN retention_pct END) AS offset_1,
       max(CASE WHEN months_since_enrollment = 2 THEN retention_pct END) AS offset_2,
       max(CASE WHEN months_since_enrollment = 3 THEN retention_pct END) AS offset_3,
       max(CASE WHEN months_since_enrollment = 4 THEN retention_pct END) AS offset_4,
       max(CASE WHEN months_since_enrollment = 5 THEN retention_pct END) AS offset_5,
       max(CASE WHEN months_since_enrollment = 6 THEN retention_pct END) AS offset_6,
       max(CASE WHEN months_since_enrollment = 7 THEN retention_pct END) AS offset_7,
       max(CASE WHEN months_since_enrollment = 8 THEN retention_pct END) AS offset_8,
       max(CASE WHEN months_since_enrollment = 9 THEN retention_pct END) AS offset_9,
       max(CASE WHEN months_since_enrollment = 10 THEN retention_pct END) AS offset_10,
       max(CASE WHEN months_since_enrollment = 11 THEN retention_pct END) AS offset_11,
       max(CASE WHEN months_since_enrollment = 12 THEN retention_pct END) AS offset_12
FROM mart_smb_cohort_retention WHERE months_since_enrollment <= 12
GROUP BY cohort_month
