-- needs: stg_payment_events
SELECT virtual_card_id, min(invoice_id) AS invoice_id, min(smb_id) AS smb_id,
       min(CASE WHEN event_type = 'vc_issued' THEN event_ts END) AS issued_at,
       min(CASE WHEN event_type = 'authorized' THEN event_ts END) AS authorized_at,
       min(CASE WHEN event_type = 'captured' THEN event_ts END) AS captured_at,
       min(CASE WHEN event_type = 'declined' THEN event_ts END) AS declined_at,
       min(CASE WHEN event_type = 'expired' THEN event_ts END) AS expired_at,
       min(CASE WHEN event_type = 'reissued' THEN event_ts END) AS reissued_at,
       min(CASE WHEN event_type = 'chargeback' THEN event_ts END) AS chargeback_at,
       coalesce(max(CASE WHEN event_type = 'captured' THEN amount END),
                max(CASE WHEN event_type = 'vc_issued' THEN amount END),
                max(CASE WHEN event_type = 'reissued' THEN amount END)) AS amount,
       max(CASE WHEN event_type = 'captured' THEN interchange_fee END) AS interchange_fee,
       max(CASE WHEN event_type = 'declined' THEN decline_reason END) AS decline_reason,
       max(CASE WHEN event_type = 'chargeback' THEN chargeback_reason END) AS chargeback_reason,
       count(*) AS event_count
FROM stg_payment_events
GROUP BY virtual_card_id
