-- needs: churn_candidates
SELECT s.smb_id, s.business_name, s.industry, s.state, s.enrolled_at, s.activated_at,
       coalesce(c.new_churned_at, s.churned_at) AS churned_at, s.size_tier
FROM raw_smbs s LEFT JOIN churn_candidates c ON c.smb_id = s.smb_id
