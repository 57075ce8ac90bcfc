-- needs:
WITH checked_smbs AS (
    SELECT *, false AS unresolved
    FROM (SELECT *, smb_id IS NULL OR enrolled_at IS NULL OR coalesce(length(smb_id) > 20, false) OR coalesce(length(business_name) > 200, false) OR coalesce(length(industry) > 50, false) OR coalesce(length(state) > 2, false) OR coalesce(length(size_tier) > 10, false)
                 OR count(*) OVER (PARTITION BY smb_id) > 1 AS invalid
          FROM (SELECT *, count(*) AS copies FROM raw_smbs GROUP BY ALL))
), checked_interchange_rates AS (
    SELECT *, false AS unresolved
    FROM (SELECT *, rate_id IS NULL OR coalesce(length(rate_id) > 20, false) OR coalesce(length(card_network) > 20, false) OR coalesce(length(industry) > 50, false)
                 OR count(*) OVER (PARTITION BY rate_id) > 1 AS invalid
          FROM (SELECT *, count(*) AS copies FROM raw_interchange_rates GROUP BY ALL))
), checked_acquisitions AS (
    SELECT *, smb_id IS NOT NULL AND smb_id NOT IN (SELECT smb_id FROM checked_smbs WHERE NOT invalid AND NOT unresolved) AS unresolved
    FROM (SELECT *, acquisition_id IS NULL OR acquired_at IS NULL OR coalesce(length(acquisition_id) > 20, false) OR coalesce(length(smb_id) > 20, false) OR coalesce(length(channel) > 30, false) OR coalesce(length(campaign) > 100, false)
                 OR count(*) OVER (PARTITION BY acquisition_id) > 1 AS invalid
          FROM (SELECT *, count(*) AS copies FROM raw_acquisitions GROUP BY ALL))
), checked_invoices AS (
    SELECT *, smb_id IS NOT NULL AND smb_id NOT IN (SELECT smb_id FROM checked_smbs WHERE NOT invalid AND NOT unresolved) AS unresolved
    FROM (SELECT *, invoice_id IS NULL OR invoice_sent_at IS NULL OR coalesce(length(invoice_id) > 20, false) OR coalesce(length(smb_id) > 20, false) OR coalesce(length(payer_id) > 20, false)
                 OR count(*) OVER (PARTITION BY invoice_id) > 1 AS invalid
          FROM (SELECT *, count(*) AS copies FROM raw_invoices GROUP BY ALL))
), checked_payment_events AS (
    SELECT *, invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM checked_invoices WHERE NOT invalid AND NOT unresolved) AS unresolved
    FROM (SELECT *, event_id IS NULL OR event_ts IS NULL OR coalesce(length(event_id) > 20, false) OR coalesce(length(invoice_id) > 20, false) OR coalesce(length(smb_id) > 20, false) OR coalesce(length(virtual_card_id) > 20, false) OR coalesce(length(event_type) > 20, false) OR coalesce(length(decline_reason) > 50, false) OR coalesce(length(chargeback_reason) > 50, false)
                 OR count(*) OVER (PARTITION BY event_id) > 1 AS invalid
          FROM (SELECT *, count(*) AS copies FROM raw_payment_events GROUP BY ALL))
), checked_reconciliations AS (
    SELECT *, invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM checked_invoices WHERE NOT invalid AND NOT unresolved) AS unresolved
    FROM (SELECT *, reconciliation_id IS NULL OR coalesce(length(reconciliation_id) > 20, false) OR coalesce(length(invoice_id) > 20, false) OR coalesce(length(reconciliation_status) > 20, false) OR coalesce(length(source_system) > 20, false)
                 OR count(*) OVER (PARTITION BY reconciliation_id) > 1 AS invalid
          FROM (SELECT *, count(*) AS copies FROM raw_reconciliations GROUP BY ALL))
), everything AS (
    SELECT 'raw_smbs' AS table_name, copies, invalid, unresolved FROM checked_smbs
    UNION ALL SELECT 'raw_interchange_rates' AS table_name, copies, invalid, unresolved FROM checked_interchange_rates
    UNION ALL SELECT 'raw_acquisitions' AS table_name, copies, invalid, unresolved FROM checked_acquisitions
    UNION ALL SELECT 'raw_invoices' AS table_name, copies, invalid, unresolved FROM checked_invoices
    UNION ALL SELECT 'raw_payment_events' AS table_name, copies, invalid, unresolved FROM checked_payment_events
    UNION ALL SELECT 'raw_reconciliations' AS table_name, copies, invalid, unresolved FROM checked_reconciliations
)
SELECT table_name, CAST(sum(copies) AS BIGINT) AS received_rows, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE invalid) AS invalid_rows, count(*) FILTER (WHERE unresolved AND NOT invalid) AS unresolved_rows,
       count(*) FILTER (WHERE NOT invalid AND NOT unresolved) AS loaded_rows
FROM everything GROUP BY table_name
