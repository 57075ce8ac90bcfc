-- needs:
SELECT virtual_card_id,
       bool_or(coalesce(event_type IN ('vc_issued', 'reissued'), false)) AS has_start,
       count(event_type) AS typed_rows, count(*) AS event_count, min(event_ts) AS first_event_ts
FROM raw_payment_events GROUP BY virtual_card_id
