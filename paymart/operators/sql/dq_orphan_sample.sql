-- needs: card_flags
-- order: virtual_card_id ASC NULLS LAST
SELECT virtual_card_id, event_count, first_event_ts FROM card_flags
WHERE typed_rows > 0 AND NOT has_start ORDER BY virtual_card_id ASC NULLS LAST LIMIT 5
