-- needs: orphan_issue_events
SELECT * FROM raw_payment_events UNION ALL SELECT * FROM orphan_issue_events
