-- needs: dq_fee_ratio
SELECT event_id, invoice_id, amount, interchange_fee,
       CAST(CAST(sign(CAST(interchange_fee * 10000 AS HUGEINT)) * ((200 * abs(CAST(interchange_fee * 10000 AS HUGEINT)) + CAST(amount * 100 AS HUGEINT)) // (2 * CAST(amount * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) AS fee_pct
FROM dq_fee_ratio
