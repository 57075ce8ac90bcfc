-- needs: mart_smb_cohort_retention
-- order: cohort_month
SELECT cohort_month, activity_month, smbs_enrolled, smbs_active, retention_pct
FROM mart_smb_cohort_retention WHERE months_since_enrollment = 3
