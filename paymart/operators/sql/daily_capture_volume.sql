-- needs: fct_payment_lifecycle
SELECT CAST(captured_at AS DATE) AS capture_date,
       CASE WHEN position(substr(md5(virtual_card_id), 8, 1) IN '02468ace') > 0 THEN 'visa' ELSE 'mastercard' END AS card_network,
       strftime(CAST(captured_at AS DATE), '%Y-%m') AS year_month,
       dayofweek(CAST(captured_at AS DATE)) IN (0, 6) AS is_weekend,
       count(*) AS captured_cards,
       count(*) FILTER (WHERE final_status = 'chargebacked') AS chargebacked_cards,
       CAST(sum(amount) AS DECIMAL(22,2)) AS gmv,
       CAST(sum(interchange_fee) AS DECIMAL(22,4)) AS fees
FROM fct_payment_lifecycle
WHERE captured_at IS NOT NULL AND CAST(captured_at AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2027-12-31'
GROUP BY 1, 2, 3, 4
