-- needs: dim_smb fct_invoices fct_payment_lifecycle
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (
SELECT 'raw_smbs' AS table_name, 'not_null' AS rule, 'smb_id' AS column_name, count(*) FILTER (WHERE smb_id IS NULL) AS violations FROM raw_smbs
UNION ALL SELECT 'raw_smbs', 'not_null', 'enrolled_at', count(*) FILTER (WHERE enrolled_at IS NULL) FROM raw_smbs
UNION ALL SELECT 'raw_smbs', 'max_length', 'smb_id', count(*) FILTER (WHERE length(smb_id) > 20) FROM raw_smbs
UNION ALL SELECT 'raw_smbs', 'max_length', 'business_name', count(*) FILTER (WHERE length(business_name) > 200) FROM raw_smbs
UNION ALL SELECT 'raw_smbs', 'max_length', 'industry', count(*) FILTER (WHERE length(industry) > 50) FROM raw_smbs
UNION ALL SELECT 'raw_smbs', 'max_length', 'state', count(*) FILTER (WHERE length(state) > 2) FROM raw_smbs
UNION ALL SELECT 'raw_smbs', 'max_length', 'size_tier', count(*) FILTER (WHERE length(size_tier) > 10) FROM raw_smbs
UNION ALL SELECT 'raw_smbs', 'unique', 'smb_id', count(*) FROM (SELECT smb_id FROM raw_smbs GROUP BY smb_id HAVING count(*) > 1) d
UNION ALL SELECT 'raw_acquisitions' AS table_name, 'not_null' AS rule, 'acquisition_id' AS column_name, count(*) FILTER (WHERE acquisition_id IS NULL) AS violations FROM raw_acquisitions
UNION ALL SELECT 'raw_acquisitions', 'not_null', 'acquired_at', count(*) FILTER (WHERE acquired_at IS NULL) FROM raw_acquisitions
UNION ALL SELECT 'raw_acquisitions', 'max_length', 'acquisition_id', count(*) FILTER (WHERE length(acquisition_id) > 20) FROM raw_acquisitions
UNION ALL SELECT 'raw_acquisitions', 'max_length', 'smb_id', count(*) FILTER (WHERE length(smb_id) > 20) FROM raw_acquisitions
UNION ALL SELECT 'raw_acquisitions', 'max_length', 'channel', count(*) FILTER (WHERE length(channel) > 30) FROM raw_acquisitions
UNION ALL SELECT 'raw_acquisitions', 'max_length', 'campaign', count(*) FILTER (WHERE length(campaign) > 100) FROM raw_acquisitions
UNION ALL SELECT 'raw_acquisitions', 'unique', 'acquisition_id', count(*) FROM (SELECT acquisition_id FROM raw_acquisitions GROUP BY acquisition_id HAVING count(*) > 1) d
UNION ALL SELECT 'raw_interchange_rates' AS table_name, 'not_null' AS rule, 'rate_id' AS column_name, count(*) FILTER (WHERE rate_id IS NULL) AS violations FROM raw_interchange_rates
UNION ALL SELECT 'raw_interchange_rates', 'max_length', 'rate_id', count(*) FILTER (WHERE length(rate_id) > 20) FROM raw_interchange_rates
UNION ALL SELECT 'raw_interchange_rates', 'max_length', 'card_network', count(*) FILTER (WHERE length(card_network) > 20) FROM raw_interchange_rates
UNION ALL SELECT 'raw_interchange_rates', 'max_length', 'industry', count(*) FILTER (WHERE length(industry) > 50) FROM raw_interchange_rates
UNION ALL SELECT 'raw_interchange_rates', 'unique', 'rate_id', count(*) FROM (SELECT rate_id FROM raw_interchange_rates GROUP BY rate_id HAVING count(*) > 1) d
UNION ALL SELECT 'raw_invoices' AS table_name, 'not_null' AS rule, 'invoice_id' AS column_name, count(*) FILTER (WHERE invoice_id IS NULL) AS violations FROM raw_invoices
UNION ALL SELECT 'raw_invoices', 'not_null', 'invoice_sent_at', count(*) FILTER (WHERE invoice_sent_at IS NULL) FROM raw_invoices
UNION ALL SELECT 'raw_invoices', 'max_length', 'invoice_id', count(*) FILTER (WHERE length(invoice_id) > 20) FROM raw_invoices
UNION ALL SELECT 'raw_invoices', 'max_length', 'smb_id', count(*) FILTER (WHERE length(smb_id) > 20) FROM raw_invoices
UNION ALL SELECT 'raw_invoices', 'max_length', 'payer_id', count(*) FILTER (WHERE length(payer_id) > 20) FROM raw_invoices
UNION ALL SELECT 'raw_invoices', 'unique', 'invoice_id', count(*) FROM (SELECT invoice_id FROM raw_invoices GROUP BY invoice_id HAVING count(*) > 1) d
UNION ALL SELECT 'raw_payment_events' AS table_name, 'not_null' AS rule, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS violations FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'not_null', 'event_ts', count(*) FILTER (WHERE event_ts IS NULL) FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'max_length', 'event_id', count(*) FILTER (WHERE length(event_id) > 20) FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'max_length', 'invoice_id', count(*) FILTER (WHERE length(invoice_id) > 20) FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'max_length', 'smb_id', count(*) FILTER (WHERE length(smb_id) > 20) FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'max_length', 'virtual_card_id', count(*) FILTER (WHERE length(virtual_card_id) > 20) FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'max_length', 'event_type', count(*) FILTER (WHERE length(event_type) > 20) FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'max_length', 'decline_reason', count(*) FILTER (WHERE length(decline_reason) > 50) FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'max_length', 'chargeback_reason', count(*) FILTER (WHERE length(chargeback_reason) > 50) FROM raw_payment_events
UNION ALL SELECT 'raw_payment_events', 'unique', 'event_id', count(*) FROM (SELECT event_id FROM raw_payment_events GROUP BY event_id HAVING count(*) > 1) d
UNION ALL SELECT 'raw_reconciliations' AS table_name, 'not_null' AS rule, 'reconciliation_id' AS column_name, count(*) FILTER (WHERE reconciliation_id IS NULL) AS violations FROM raw_reconciliations
UNION ALL SELECT 'raw_reconciliations', 'max_length', 'reconciliation_id', count(*) FILTER (WHERE length(reconciliation_id) > 20) FROM raw_reconciliations
UNION ALL SELECT 'raw_reconciliations', 'max_length', 'invoice_id', count(*) FILTER (WHERE length(invoice_id) > 20) FROM raw_reconciliations
UNION ALL SELECT 'raw_reconciliations', 'max_length', 'reconciliation_status', count(*) FILTER (WHERE length(reconciliation_status) > 20) FROM raw_reconciliations
UNION ALL SELECT 'raw_reconciliations', 'max_length', 'source_system', count(*) FILTER (WHERE length(source_system) > 20) FROM raw_reconciliations
UNION ALL SELECT 'raw_reconciliations', 'unique', 'reconciliation_id', count(*) FROM (SELECT reconciliation_id FROM raw_reconciliations GROUP BY reconciliation_id HAVING count(*) > 1) d
UNION ALL SELECT 'dim_smb', 'unique', 'smb_id', count(*) FROM (SELECT smb_id FROM dim_smb GROUP BY smb_id HAVING count(*) > 1) d
UNION ALL SELECT 'fct_invoices', 'unique', 'invoice_id', count(*) FROM (SELECT invoice_id FROM fct_invoices GROUP BY invoice_id HAVING count(*) > 1) d
UNION ALL SELECT 'fct_payment_lifecycle', 'unique', 'virtual_card_id', count(*) FROM (SELECT virtual_card_id FROM fct_payment_lifecycle GROUP BY virtual_card_id HAVING count(*) > 1) d
UNION ALL SELECT 'raw_acquisitions', 'reference', 'smb_id', count(*) FROM raw_acquisitions c WHERE c.smb_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_smbs p WHERE p.smb_id = c.smb_id)
UNION ALL SELECT 'raw_invoices', 'reference', 'smb_id', count(*) FROM raw_invoices c WHERE c.smb_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_smbs p WHERE p.smb_id = c.smb_id)
UNION ALL SELECT 'raw_payment_events', 'reference', 'smb_id', count(*) FROM raw_payment_events c WHERE c.smb_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_smbs p WHERE p.smb_id = c.smb_id)
UNION ALL SELECT 'raw_payment_events', 'reference', 'invoice_id', count(*) FROM raw_payment_events c WHERE c.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_invoices p WHERE p.invoice_id = c.invoice_id)
UNION ALL SELECT 'raw_reconciliations', 'reference', 'invoice_id', count(*) FROM raw_reconciliations c WHERE c.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_invoices p WHERE p.invoice_id = c.invoice_id)
) r
