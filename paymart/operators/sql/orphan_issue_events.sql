-- needs: card_flags
SELECT 'fixevt_' || printf('%06d', row_number() OVER (ORDER BY f.virtual_card_id)) AS event_id,
       f.invoice_id, f.smb_id, f.virtual_card_id, 'vc_issued' AS event_type,
       f.event_ts - INTERVAL 1 MINUTE AS event_ts, f.amount,
       CAST(NULL AS DECIMAL(12,4)) AS interchange_fee, CAST(NULL AS VARCHAR) AS decline_reason,
       CAST(NULL AS VARCHAR) AS chargeback_reason
FROM (
  SELECT e.virtual_card_id, e.invoice_id, e.smb_id, e.event_ts, e.amount,
         row_number() OVER (PARTITION BY e.virtual_card_id ORDER BY e.event_ts, e.event_id) AS rn
  FROM raw_payment_events e JOIN card_flags c ON c.virtual_card_id = e.virtual_card_id
  WHERE c.typed_rows > 0 AND NOT c.has_start
) f WHERE f.rn = 1
