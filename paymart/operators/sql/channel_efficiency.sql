-- needs: mart_channel_unit_economics
SELECT channel, acquired, activated, total_cac, total_revenue, blended_cac, activation_rate_pct, wasted_cac,
       CASE WHEN max(wasted_cac) OVER () <> 0 THEN wasted_cac / max(wasted_cac) OVER () END AS waste_share
FROM (
  SELECT channel, acquired, activated, total_cac, total_revenue,
         CAST(total_cac AS DOUBLE) / acquired AS blended_cac,
         100.0 * CAST(activated AS DOUBLE) / acquired AS activation_rate_pct,
         CAST(acquired - activated AS DOUBLE) * (CAST(total_cac AS DOUBLE) / acquired) AS wasted_cac
  FROM (SELECT channel, CAST(sum(smbs_acquired) AS BIGINT) AS acquired, CAST(sum(activated_smbs) AS BIGINT) AS activated,
               CAST(sum(total_cac) AS DECIMAL(22,2)) AS total_cac, CAST(sum(total_revenue) AS DECIMAL(22,2)) AS total_revenue
        FROM mart_channel_unit_economics GROUP BY channel) c
) d
