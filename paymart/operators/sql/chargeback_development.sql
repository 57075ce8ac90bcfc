-- needs: fct_payment_lifecycle
WITH cards AS (
    SELECT CAST(date_trunc('month', captured_at) AS DATE) AS capture_month, chargeback_at, amount
    FROM fct_payment_lifecycle WHERE captured_at IS NOT NULL
), months AS (
    SELECT capture_month, CAST(unnest(range(0, date_diff('month', capture_month, DATE '2026-03-31') + 1)) AS INTEGER) AS months_since_capture
    FROM (SELECT DISTINCT capture_month FROM cards WHERE capture_month <= DATE '2026-03-31')
)
SELECT capture_month, months_since_capture, count(*) AS captured_cards,
       count(*) FILTER (WHERE chargeback_at < capture_month + to_months(months_since_capture + 1)) AS charged_back_cards,
       CAST(coalesce(sum(amount) FILTER (WHERE chargeback_at < capture_month + to_months(months_since_capture + 1)), 0) AS DECIMAL(22,2)) AS charged_back_amount,
       100.0 * CAST(count(*) FILTER (WHERE chargeback_at < capture_month + to_months(months_since_capture + 1)) AS DOUBLE) / count(*) AS chargeback_rate_pct
FROM months JOIN cards USING (capture_month)
GROUP BY capture_month, months_since_capture
