-- needs:
WITH accounts AS (
    SELECT enrolled_at, activated_at, CAST(date_trunc('month', enrolled_at) AS DATE) AS cohort_month,
           least(coalesce(activated_at, enrolled_at + INTERVAL 14 DAY), enrolled_at + INTERVAL 14 DAY) AS until
    FROM raw_smbs
), times AS (
    SELECT t.enrolled_at, count(*) AS waiting
    FROM (SELECT DISTINCT enrolled_at FROM accounts) t JOIN accounts w ON w.enrolled_at <= t.enrolled_at AND w.until > t.enrolled_at
    GROUP BY t.enrolled_at
)
SELECT cohort_month, count(*) AS accounts,
       CAST(sum(coalesce(waiting, 0) - CAST(until > a.enrolled_at AS INTEGER)) AS DOUBLE) / count(*) AS avg_waiting,
       100.0 * CAST(count(*) FILTER (WHERE activated_at <= a.enrolled_at + INTERVAL 14 DAY) AS DOUBLE) / count(*) AS activated_in_time_pct,
       quantile_cont(CAST(epoch_us(activated_at) - epoch_us(a.enrolled_at) AS DOUBLE), 0.5) / 3600000000.0 AS median_hours_to_activate
FROM accounts a LEFT JOIN times t ON t.enrolled_at = a.enrolled_at
GROUP BY cohort_month
HAVING last_day(cohort_month) + INTERVAL 14 DAY <= DATE '2026-03-31'
