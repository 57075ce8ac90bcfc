-- needs: mart_reconciliation_exceptions
SELECT exception_type, size_tier, exceptions, invoice_dollars, abs_delta,
       CASE WHEN sum(invoice_dollars) OVER (PARTITION BY exception_type) <> 0
            THEN 100.0 * CAST(invoice_dollars AS DOUBLE) / CAST(sum(invoice_dollars) OVER (PARTITION BY exception_type) AS DOUBLE) END AS tier_share_pct
FROM (SELECT exception_type, size_tier, count(*) AS exceptions,
             CAST(sum(invoice_amount) AS DECIMAL(22,2)) AS invoice_dollars,
             CAST(sum(abs(reconciliation_delta)) AS DECIMAL(22,2)) AS abs_delta
      FROM mart_reconciliation_exceptions GROUP BY exception_type, size_tier) t
