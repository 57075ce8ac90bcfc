-- needs: mart_virtual_card_lifecycle
SELECT issue_month, card_network, CAST(sum(original_vcs) AS BIGINT) AS original_vcs,
       CAST(sum(first_time_successes) AS BIGINT) AS successes,
       CASE WHEN sum(original_vcs) > 0 THEN 100.0 * CAST(sum(first_time_successes) AS DOUBLE) / CAST(sum(original_vcs) AS DOUBLE) END AS success_rate_pct
FROM mart_virtual_card_lifecycle WHERE issue_month <= DATE '2026-03-01'
GROUP BY issue_month, card_network
