-- needs:
SELECT smb_id, trim(business_name, ' ') AS business_name, lower(industry) AS industry,
       upper(state) AS state_code, enrolled_at, activated_at, churned_at, size_tier,
       CASE WHEN activated_at IS NULL THEN 'never_activated'
            WHEN churned_at IS NOT NULL THEN 'churned' ELSE 'active' END AS smb_status
FROM raw_smbs
