-- needs: mart_channel_unit_economics
-- order: avg_ltv_cac DESC NULLS LAST, channel
SELECT channel,
       CASE WHEN count(ltv_cac_ratio) > 0 THEN CAST(CAST(sign(sum(CAST(ltv_cac_ratio * 100 AS HUGEINT))) * ((2 * abs(sum(CAST(ltv_cac_ratio * 100 AS HUGEINT))) + count(ltv_cac_ratio)) // (2 * CAST(count(ltv_cac_ratio) AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) END AS avg_ltv_cac
FROM mart_channel_unit_economics GROUP BY channel
