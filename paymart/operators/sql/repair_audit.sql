-- needs: dq_fee_ratio card_flags churn_candidates
SELECT 'fee_scale' AS repair, (SELECT count(*) FROM dq_fee_ratio) AS rows_affected
UNION ALL SELECT 'orphan_cards', (SELECT count(*) FROM card_flags WHERE typed_rows > 0 AND NOT has_start AND virtual_card_id IS NOT NULL)
UNION ALL SELECT 'churn_backfill', (SELECT count(*) FROM churn_candidates)
