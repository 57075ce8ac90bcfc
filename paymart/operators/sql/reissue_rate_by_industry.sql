-- needs: card_network_assign
SELECT industry, original_vcs, first_time_successes, reissued_originals,
       CASE WHEN original_vcs > 0 THEN CAST(CAST((20000 * CAST(first_time_successes AS HUGEINT) + original_vcs) // (2 * CAST(original_vcs AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) END AS first_time_success_rate_pct,
       CASE WHEN original_vcs > 0 THEN CAST(CAST((20000 * CAST(reissued_originals AS HUGEINT) + original_vcs) // (2 * CAST(original_vcs AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(7,2)) END AS reissue_rate_pct
FROM (SELECT industry, count(*) FILTER (WHERE NOT is_reissued_vc) AS original_vcs,
             count(*) FILTER (WHERE was_first_time_success) AS first_time_successes,
             count(*) FILTER (WHERE invoice_had_reissue AND NOT is_reissued_vc) AS reissued_originals
      FROM card_network_assign GROUP BY industry) t
