-- needs: fee_pct_rows
SELECT DISTINCT event_id, invoice_id, amount, interchange_fee, fee_pct FROM fee_pct_rows
