-- needs:
SELECT event_id, event_type, event_ts FROM raw_payment_events
WHERE (event_ts < TIMESTAMP '2024-10-01 00:00:00' OR event_ts > TIMESTAMP '2026-05-01 00:00:00')
  AND event_type <> 'chargeback'
