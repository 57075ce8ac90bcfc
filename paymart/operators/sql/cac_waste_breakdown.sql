-- needs: dim_smb
WITH accounts AS (
    SELECT acquisition_channel AS channel, acquisition_campaign, size_tier, cac_usd, activated_at,
           CAST(CAST(floor(days_acquisition_to_enroll / 7.0) AS BIGINT) AS VARCHAR) AS weeks
    FROM dim_smb WHERE acquisition_channel IS NOT NULL AND cac_usd IS NOT NULL
), segments AS (
    SELECT channel, 'campaign' AS breakdown, acquisition_campaign AS segment, cac_usd, activated_at FROM accounts
    UNION ALL SELECT channel, 'size_tier', size_tier, cac_usd, activated_at FROM accounts
    UNION ALL SELECT channel, 'weeks_to_enroll', weeks, cac_usd, activated_at FROM accounts
), channels AS (
    SELECT channel, 100.0 * CAST(coalesce(sum(cac_usd) FILTER (WHERE activated_at IS NULL), 0) AS DOUBLE) / nullif(CAST(sum(cac_usd) AS DOUBLE), 0) AS usual
    FROM accounts GROUP BY channel
), counted AS (
    SELECT channel, breakdown, segment, count(*) AS accounts, count(*) FILTER (WHERE activated_at IS NULL) AS never_activated,
           CAST(sum(cac_usd) AS DECIMAL(20,2)) AS total_cac,
           CAST(coalesce(sum(cac_usd) FILTER (WHERE activated_at IS NULL), 0) AS DECIMAL(20,2)) AS wasted_cac
    FROM segments GROUP BY ALL
)
SELECT c.*, 100.0 * CAST(wasted_cac AS DOUBLE) / nullif(CAST(total_cac AS DOUBLE), 0) AS wasted_pct,
       100.0 * CAST(wasted_cac AS DOUBLE) / nullif(CAST(total_cac AS DOUBLE), 0) / nullif(usual, 0) AS concentration
FROM counted c JOIN channels USING (channel)
