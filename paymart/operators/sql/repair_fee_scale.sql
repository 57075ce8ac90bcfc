-- needs:
SELECT event_id, invoice_id, smb_id, virtual_card_id, event_type, event_ts, amount,
       CASE WHEN event_type = 'captured' AND amount > 0 AND interchange_fee > amount * 0.10
            THEN CAST(CAST(sign(CAST(interchange_fee * 10000 AS HUGEINT)) * ((2 * abs(CAST(interchange_fee * 10000 AS HUGEINT)) + 100) // 200) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(12,4))
            ELSE interchange_fee END AS interchange_fee,
       decline_reason, chargeback_reason
FROM raw_payment_events
