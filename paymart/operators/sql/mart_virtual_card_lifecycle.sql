-- needs: assigned_cards
SELECT g.issue_month, g.industry, g.card_network, g.total_vcs, g.original_vcs, g.reissued_vcs,
       g.first_time_successes,
       CASE WHEN g.original_vcs > 0 THEN CAST(CAST((20000 * CAST(g.first_time_successes AS HUGEINT) + g.original_vcs) // (2 * CAST(g.original_vcs AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) END AS first_time_success_rate_pct,
       g.declined_count, g.expired_count, g.chargebacked_count,
       CASE WHEN g.original_vcs > 0 THEN CAST(CAST((20000 * CAST(g.reissued_originals AS HUGEINT) + g.original_vcs) // (2 * CAST(g.original_vcs AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) END AS reissue_rate_pct,
       CASE WHEN g.micros_n > 0 THEN CAST(CAST(sign(g.micros_sum) * ((200 * abs(g.micros_sum) + g.micros_n * CAST(3600000000 AS HUGEINT)) // (2 * g.micros_n * CAST(3600000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_hours_to_capture,
       CASE WHEN m.mid2 IS NOT NULL THEN CAST(CAST(sign(m.mid2) * ((200 * abs(m.mid2) + CAST(7200000000 AS HUGEINT)) // CAST(14400000000 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS median_hours_to_capture,
       CAST(g.gmv_captured AS DECIMAL(22,2)) AS gmv_captured,
       CAST(g.total_interchange_fees AS DECIMAL(22,4)) AS total_interchange_fees,
       CASE WHEN g.amount_n > 0 THEN CAST(CAST(sign(g.gmv100) * ((2 * abs(g.gmv100) + g.amount_n) // (2 * g.amount_n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) END AS avg_captured_amount
FROM (
  SELECT issue_month, industry, card_network, count(*) AS total_vcs,
         count(*) FILTER (WHERE NOT is_reissued_vc) AS original_vcs,
         count(*) FILTER (WHERE is_reissued_vc) AS reissued_vcs,
         count(*) FILTER (WHERE was_first_time_success) AS first_time_successes,
         count(*) FILTER (WHERE final_status = 'declined') AS declined_count,
         count(*) FILTER (WHERE final_status = 'expired') AS expired_count,
         count(*) FILTER (WHERE final_status = 'chargebacked') AS chargebacked_count,
         count(*) FILTER (WHERE invoice_had_reissue AND NOT is_reissued_vc) AS reissued_originals,
         CAST(sum(capture_micros) AS HUGEINT) AS micros_sum,
         CAST(count(capture_micros) AS HUGEINT) AS micros_n,
         sum(amount) FILTER (WHERE final_status = 'captured') AS gmv_captured,
         sum(interchange_fee) FILTER (WHERE final_status = 'captured') AS total_interchange_fees,
         CAST(sum(CAST(amount * 100 AS HUGEINT)) FILTER (WHERE final_status = 'captured') AS HUGEINT) AS gmv100,
         CAST(count(amount) FILTER (WHERE final_status = 'captured') AS HUGEINT) AS amount_n
  FROM assigned_cards GROUP BY issue_month, industry, card_network
) g
LEFT JOIN (
  SELECT issue_month, industry, card_network,
         CAST(sum(CASE WHEN rn = (n - 1) // 2 THEN capture_micros END) AS HUGEINT)
           + CAST(sum(CASE WHEN rn = n // 2 THEN capture_micros END) AS HUGEINT) AS mid2
  FROM (SELECT issue_month, industry, card_network, capture_micros,
               row_number() OVER (PARTITION BY issue_month, industry, card_network ORDER BY capture_micros) - 1 AS rn,
               count(*) OVER (PARTITION BY issue_month, industry, card_network) AS n
        FROM assigned_cards WHERE capture_micros IS NOT NULL) r
  GROUP BY issue_month, industry, card_network
) m ON m.issue_month IS NOT DISTINCT FROM g.issue_month AND m.industry IS NOT DISTINCT FROM g.industry
   AND m.card_network IS NOT DISTINCT FROM g.card_network
