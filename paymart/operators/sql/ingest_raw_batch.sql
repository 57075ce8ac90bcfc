-- needs:
SELECT DISTINCT event_id, invoice_id, smb_id, virtual_card_id, event_type, event_ts, amount,
       interchange_fee, decline_reason, chargeback_reason
FROM raw_payment_events
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
  AND event_id IN (SELECT event_id FROM (SELECT DISTINCT * FROM raw_payment_events) d
                   GROUP BY event_id HAVING count(*) = 1)
