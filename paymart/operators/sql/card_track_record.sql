-- needs: started_cards
SELECT c.virtual_card_id, c.smb_id, c.payer_id, c.started_at,
       a.cards AS account_cards, a.declines AS account_declines, a.chargebacks AS account_chargebacks, a.captured AS account_captured_amount,
       p.cards AS payer_cards, p.declines AS payer_declines, p.chargebacks AS payer_chargebacks, c.final_status
FROM started_cards c
LEFT JOIN (SELECT t.virtual_card_id, count(*) FILTER (WHERE o.started_at < t.started_at) AS cards,
                  count(*) FILTER (WHERE o.virtual_card_id <> t.virtual_card_id AND o.declined_at < t.started_at) AS declines,
                  count(*) FILTER (WHERE o.virtual_card_id <> t.virtual_card_id AND o.chargeback_at < t.started_at) AS chargebacks,
                  CAST(coalesce(sum(o.amount) FILTER (WHERE o.virtual_card_id <> t.virtual_card_id AND o.captured_at < t.started_at), 0) AS DECIMAL(22,2)) AS captured
           FROM started_cards t JOIN started_cards o ON o.smb_id = t.smb_id GROUP BY t.virtual_card_id) a ON a.virtual_card_id = c.virtual_card_id
LEFT JOIN (SELECT t.virtual_card_id, count(*) FILTER (WHERE o.started_at < t.started_at) AS cards,
                  count(*) FILTER (WHERE o.virtual_card_id <> t.virtual_card_id AND o.declined_at < t.started_at) AS declines,
                  count(*) FILTER (WHERE o.virtual_card_id <> t.virtual_card_id AND o.chargeback_at < t.started_at) AS chargebacks
           FROM started_cards t JOIN started_cards o ON o.payer_id = t.payer_id GROUP BY t.virtual_card_id) p ON p.virtual_card_id = c.virtual_card_id
WHERE c.started_at IS NOT NULL
