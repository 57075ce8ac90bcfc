-- needs: stg_payment_events
WITH charged AS (
    SELECT invoice_id, count(*) FILTER (WHERE event_type = 'captured') AS captures,
           count(DISTINCT virtual_card_id) FILTER (WHERE event_type = 'captured') AS cards,
           CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'captured'), 0) AS DECIMAL(22,2)) AS captured_amount,
           CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'chargeback'), 0) AS DECIMAL(22,2)) AS charged_back_amount
    FROM stg_payment_events GROUP BY invoice_id
)
SELECT i.invoice_id, i.smb_id, i.payer_id, i.invoice_amount, coalesce(captures, 0) AS captures, coalesce(cards, 0) AS cards,
       coalesce(captured_amount, 0) AS captured_amount, coalesce(charged_back_amount, 0) AS charged_back_amount,
       CAST(greatest(coalesce(captured_amount - charged_back_amount, 0) - i.invoice_amount, 0) AS DECIMAL(22,2)) AS refund_due
FROM raw_invoices i LEFT JOIN charged c ON c.invoice_id = i.invoice_id
WHERE coalesce(captured_amount, 0) > i.invoice_amount
