-- needs: dim_smb
SELECT enrollment_cohort_month AS cohort_month, count(*) AS smbs_enrolled
FROM dim_smb WHERE activated_at IS NOT NULL GROUP BY enrollment_cohort_month
