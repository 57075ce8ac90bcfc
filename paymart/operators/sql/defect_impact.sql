-- needs: card_flags dq_fee_ratio repair_fee_scale
SELECT e.captures, b.bad_fee_rows,
       CASE WHEN e.captures > 0 THEN 100.0 * CAST(b.bad_fee_rows AS DOUBLE) / e.captures END AS bad_fee_rate_pct,
       c.cards, c.orphan_cards,
       CASE WHEN c.cards > 0 THEN 100.0 * CAST(c.orphan_cards AS DOUBLE) / c.cards END AS orphan_rate_pct,
       e.fees_before, a.fees_after,
       CASE WHEN a.fees_after <> 0 THEN CAST(e.fees_before AS DOUBLE) / CAST(a.fees_after AS DOUBLE) END AS fee_inflation
FROM (SELECT count(*) FILTER (WHERE event_type = 'captured') AS captures,
             CAST(sum(interchange_fee) FILTER (WHERE event_type = 'captured') AS DECIMAL(22,4)) AS fees_before
      FROM raw_payment_events) e,
     (SELECT count(*) AS bad_fee_rows FROM dq_fee_ratio) b,
     (SELECT count(*) AS cards, count(*) FILTER (WHERE typed_rows > 0 AND NOT has_start) AS orphan_cards FROM card_flags) c,
     (SELECT CAST(sum(interchange_fee) FILTER (WHERE event_type = 'captured') AS DECIMAL(22,4)) AS fees_after FROM repair_fee_scale) a
