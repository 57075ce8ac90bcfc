-- needs:
SELECT acquisition_id, smb_id, lower(channel) AS channel, campaign, cost_usd AS cac_usd, acquired_at
FROM raw_acquisitions
