-- needs:
SELECT event_id, invoice_id, amount, interchange_fee FROM raw_payment_events
WHERE event_type = 'captured' AND amount > 0 AND interchange_fee > amount * 0.10
