-- needs:
SELECT * FROM raw_reconciliations UNION ALL SELECT * FROM raw_reconciliations
