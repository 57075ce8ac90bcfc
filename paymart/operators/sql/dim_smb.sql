-- needs: stg_smbs stg_acquisitions
SELECT s.smb_id, s.business_name, s.industry, s.state_code, s.size_tier, s.enrolled_at,
       s.activated_at, s.churned_at, s.smb_status,
       a.channel AS acquisition_channel, a.campaign AS acquisition_campaign, a.cac_usd, a.acquired_at,
       CAST(date_diff('day', CAST(a.acquired_at AS DATE), CAST(s.enrolled_at AS DATE)) AS INTEGER) AS days_acquisition_to_enroll,
       CAST(date_diff('day', CAST(s.enrolled_at AS DATE), CAST(s.activated_at AS DATE)) AS INTEGER) AS days_enroll_to_activate,
       CAST(date_diff('day', CAST(s.enrolled_at AS DATE), coalesce(CAST(s.churned_at AS DATE), current_date)) AS INTEGER) AS tenure_days,
       CAST(date_trunc('month', s.enrolled_at) AS DATE) AS enrollment_cohort_month
FROM stg_smbs s LEFT JOIN stg_acquisitions a ON a.smb_id = s.smb_id
