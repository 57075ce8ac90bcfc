-- needs: stg_invoices invoice_event_rollup invoice_reconciliation_rollup
SELECT i.invoice_id, i.smb_id, i.payer_id,
       CASE WHEN CAST(i.invoice_sent_at AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2027-12-31'
            THEN CAST(i.invoice_sent_at AS DATE) END AS invoice_date,
       CASE WHEN CAST(i.invoice_sent_at AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2027-12-31'
            THEN CAST(date_trunc('month', i.invoice_sent_at) AS DATE) END AS invoice_month,
       i.invoice_amount, i.invoice_sent_at, i.due_date, i.net_days,
       coalesce(e.was_captured, false) AS was_captured,
       coalesce(e.was_chargebacked, false) AS was_chargebacked,
       coalesce(e.had_expiry, false) AS had_expiry,
       coalesce(e.had_reissue, false) AS had_reissue,
       CAST(coalesce(e.vc_count, 0) AS BIGINT) AS vc_count,
       e.first_issued_at, e.first_captured_at,
       CAST(date_diff('day', CAST(i.invoice_sent_at AS DATE), CAST(e.first_captured_at AS DATE)) AS INTEGER) AS days_to_cash,
       e.total_interchange_fee, r.amount_received, r.reconciliation_status, r.reconciled_at, r.source_system,
       CASE WHEN coalesce(e.was_chargebacked, false) THEN 'chargebacked'
            WHEN coalesce(e.was_captured, false) THEN 'captured'
            WHEN e.first_issued_at IS NOT NULL THEN 'in_flight'
            ELSE 'no_payment_attempt' END AS invoice_outcome
FROM stg_invoices i
LEFT JOIN invoice_event_rollup e ON e.invoice_id = i.invoice_id
LEFT JOIN invoice_reconciliation_rollup r ON r.invoice_id = i.invoice_id
