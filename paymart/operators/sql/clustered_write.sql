-- needs:
SELECT event_id, invoice_id, smb_id, virtual_card_id, event_type, event_ts, amount, interchange_fee,
       decline_reason, chargeback_reason
FROM raw_payment_events
