-- needs:
SELECT virtual_card_id, count(DISTINCT event_id) AS event_count, min(event_ts) AS first_event_ts
FROM raw_payment_events GROUP BY virtual_card_id
HAVING count(event_type) > 0 AND NOT bool_or(coalesce(event_type IN ('vc_issued', 'reissued'), false))
