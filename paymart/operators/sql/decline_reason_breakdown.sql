-- needs: fct_payment_lifecycle stg_smbs
SELECT issue_month, industry, final_status AS outcome, reason, count(*) AS cards, started_cards,
       100.0 * count(*) / started_cards AS rate_pct
FROM (SELECT *, count(*) OVER (PARTITION BY issue_month, industry) AS started_cards
      FROM (SELECT CAST(date_trunc('month', coalesce(l.issued_at, l.reissued_at)) AS DATE) AS issue_month, s.industry, l.final_status,
                   CASE l.final_status WHEN 'declined' THEN l.decline_reason WHEN 'chargebacked' THEN l.chargeback_reason END AS reason
            FROM fct_payment_lifecycle l JOIN stg_smbs s ON s.smb_id = l.smb_id
            WHERE coalesce(l.issued_at, l.reissued_at) IS NOT NULL) c) d
WHERE final_status IN ('declined', 'chargebacked')
GROUP BY issue_month, industry, final_status, reason, started_cards
