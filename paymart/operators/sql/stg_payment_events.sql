-- needs:
SELECT DISTINCT ON (event_id)
       event_id, invoice_id, smb_id, virtual_card_id, lower(event_type) AS event_type, event_ts,
       amount, interchange_fee, decline_reason, chargeback_reason
FROM raw_payment_events
