-- needs: repair_fee_scale orphan_issue_events
SELECT * FROM repair_fee_scale UNION ALL SELECT * FROM orphan_issue_events
