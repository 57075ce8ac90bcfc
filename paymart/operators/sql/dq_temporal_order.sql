-- needs:
SELECT smb_id, enrolled_at, activated_at FROM raw_smbs WHERE activated_at < enrolled_at
