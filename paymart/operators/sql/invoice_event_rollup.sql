-- needs: stg_payment_events
SELECT invoice_id,
       bool_or(coalesce(event_type = 'captured', false)) AS was_captured,
       bool_or(coalesce(event_type = 'chargeback', false)) AS was_chargebacked,
       bool_or(coalesce(event_type = 'expired', false)) AS had_expiry,
       bool_or(coalesce(event_type = 'reissued', false)) AS had_reissue,
       count(DISTINCT virtual_card_id) AS vc_count,
       min(CASE WHEN event_type = 'vc_issued' THEN event_ts END) AS first_issued_at,
       min(CASE WHEN event_type = 'captured' THEN event_ts END) AS first_captured_at,
       CAST(sum(CASE WHEN event_type = 'captured' THEN interchange_fee END) AS DECIMAL(22,4)) AS total_interchange_fee
FROM stg_payment_events
GROUP BY invoice_id
