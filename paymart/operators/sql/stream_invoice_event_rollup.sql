-- needs: invoice_event_rollup
SELECT * FROM invoice_event_rollup
