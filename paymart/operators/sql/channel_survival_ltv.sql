-- needs: backfill_churn stg_acquisitions account_revenue
WITH accounts AS (
    SELECT a.channel, s.smb_id, coalesce(CAST(s.churned_at AS DATE) <= DATE '2026-03-31', false) AS gone,
           greatest(0, date_diff('day', CAST(s.activated_at AS DATE),
               CASE WHEN CAST(s.churned_at AS DATE) <= DATE '2026-03-31' THEN CAST(s.churned_at AS DATE) ELSE DATE '2026-03-31' END)) AS days
    FROM backfill_churn s JOIN stg_acquisitions a ON a.smb_id = s.smb_id
    WHERE a.channel IS NOT NULL AND CAST(s.activated_at AS DATE) <= DATE '2026-03-31'
), monthly AS (
    SELECT channel, CAST(coalesce(sum(revenue), 0) AS DOUBLE) / sum(days // 30 + 1) AS r
    FROM accounts LEFT JOIN account_revenue USING (smb_id) GROUP BY channel
), risk AS (
    SELECT channel, CAST(m AS INTEGER) AS month, count(*) FILTER (WHERE days >= 30 * (m - 1)) AS at_risk,
           count(*) FILTER (WHERE gone AND days >= 30 * (m - 1) AND days < 30 * m) AS churned
    FROM accounts CROSS JOIN range(1, 25) AS months(m) GROUP BY channel, m
), curve AS (
    SELECT *, product(CASE WHEN at_risk = 0 THEN 1.0 ELSE 1 - churned / at_risk END) OVER (PARTITION BY channel ORDER BY month) AS survival
    FROM risk
), starts AS (
    SELECT *, lag(survival, 1, 1.0) OVER (PARTITION BY channel ORDER BY month) AS at_start FROM curve
)
SELECT channel, month, at_risk, churned, survival,
       r * sum(at_start) OVER (PARTITION BY channel ORDER BY month) AS ltv
FROM starts JOIN monthly USING (channel)
