-- needs:
SELECT 'raw_smbs' AS table_name, count(*) AS row_count, CAST(4800 AS BIGINT) AS lower_bound,
       CAST(5100 AS BIGINT) AS upper_bound, count(*) BETWEEN 4800 AND 5100 AS passed FROM raw_smbs
UNION ALL
SELECT 'raw_payment_events', count(*), CAST(100001 AS BIGINT), CAST(NULL AS BIGINT), count(*) >= 100001 FROM raw_payment_events
