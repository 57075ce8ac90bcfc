-- needs:
SELECT s.smb_id, l.last_capture + INTERVAL 60 DAY AS new_churned_at
FROM raw_smbs s
JOIN (SELECT smb_id, max(event_ts) AS last_capture FROM raw_payment_events WHERE event_type = 'captured' GROUP BY smb_id) l
  ON l.smb_id = s.smb_id
WHERE s.activated_at IS NOT NULL
  AND l.last_capture < (SELECT max(event_ts) FROM raw_payment_events WHERE event_type = 'captured') - INTERVAL 60 DAY
