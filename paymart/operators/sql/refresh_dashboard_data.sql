-- needs: retention_matrix success_trend channel_efficiency exception_matrix
SELECT 'retention_matrix' AS report, count(*) AS row_count FROM retention_matrix
UNION ALL SELECT 'success_trend', count(*) FROM success_trend
UNION ALL SELECT 'channel_efficiency', count(*) FROM channel_efficiency
UNION ALL SELECT 'exception_matrix', count(*) FROM exception_matrix
UNION ALL SELECT 'kpi_summary', CAST(1 AS BIGINT)
