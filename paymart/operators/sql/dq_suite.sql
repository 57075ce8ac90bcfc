-- needs: card_flags dq_fee_ratio dq_foreign_key dq_unique
SELECT 'smbs_row_count' AS "check", (SELECT count(*) FROM raw_smbs) AS observed,
       (SELECT count(*) FROM raw_smbs) BETWEEN 4800 AND 5100 AS passed
UNION ALL SELECT 'events_row_count', (SELECT count(*) FROM raw_payment_events), (SELECT count(*) FROM raw_payment_events) >= 100001
UNION ALL SELECT 'all_tables_non_empty', n, n = 0 FROM (SELECT
       CAST((SELECT count(*) FROM raw_smbs) = 0 AS INTEGER) + CAST((SELECT count(*) FROM raw_acquisitions) = 0 AS INTEGER)
     + CAST((SELECT count(*) FROM raw_interchange_rates) = 0 AS INTEGER) + CAST((SELECT count(*) FROM raw_invoices) = 0 AS INTEGER)
     + CAST((SELECT count(*) FROM raw_payment_events) = 0 AS INTEGER) + CAST((SELECT count(*) FROM raw_reconciliations) = 0 AS INTEGER) AS n)
UNION ALL SELECT 'smb_id_unique', n, n = 0 FROM (SELECT count(*) AS n FROM dq_unique WHERE table_name = 'raw_smbs')
UNION ALL SELECT 'event_id_unique', n, n = 0 FROM (SELECT count(*) AS n FROM dq_unique WHERE table_name = 'raw_payment_events')
UNION ALL SELECT 'invoice_id_unique', n, n = 0 FROM (SELECT count(*) AS n FROM dq_unique WHERE table_name = 'raw_invoices')
UNION ALL SELECT 'events_have_invoice', n, n = 0 FROM (SELECT count(*) AS n FROM dq_foreign_key WHERE relation = 'events_to_invoices')
UNION ALL SELECT 'invoices_have_smb', n, n = 0 FROM (SELECT count(*) AS n FROM dq_foreign_key WHERE relation = 'invoices_to_smbs')
UNION ALL SELECT 'invoice_amount_positive', n, n = 0 FROM (SELECT count(*) AS n FROM raw_invoices WHERE invoice_amount <= 0)
UNION ALL SELECT 'activation_after_enrollment', n, n = 0 FROM (SELECT count(*) AS n FROM raw_smbs WHERE activated_at < enrolled_at)
UNION ALL SELECT 'events_within_window', n, n = 0 FROM (SELECT count(*) AS n FROM raw_payment_events
       WHERE (event_ts < TIMESTAMP '2024-10-01 00:00:00' OR event_ts > TIMESTAMP '2026-05-01 00:00:00') AND event_type <> 'chargeback')
UNION ALL SELECT 'fee_within_range', n, n = 0 FROM (SELECT least(count(*), 5) AS n FROM dq_fee_ratio)
UNION ALL SELECT 'fee_bad_row_count', n, n = 0 FROM (SELECT count(*) AS n FROM dq_fee_ratio)
UNION ALL SELECT 'every_card_issued', n, n = 0 FROM (SELECT least(count(*), 5) AS n FROM card_flags WHERE typed_rows > 0 AND NOT has_start)
UNION ALL SELECT 'orphan_card_count', n, n = 0 FROM (SELECT count(*) AS n FROM card_flags WHERE typed_rows > 0 AND NOT has_start)
