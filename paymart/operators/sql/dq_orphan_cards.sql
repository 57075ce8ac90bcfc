-- needs: card_flags
SELECT virtual_card_id FROM card_flags WHERE typed_rows > 0 AND NOT has_start
