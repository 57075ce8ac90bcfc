-- needs: fee_pct_rows
-- order: fee_pct DESC, event_id ASC
SELECT event_id, invoice_id, amount, interchange_fee, fee_pct FROM fee_pct_rows
ORDER BY fee_pct DESC, event_id ASC LIMIT 5
