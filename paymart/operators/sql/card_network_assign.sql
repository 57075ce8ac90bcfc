-- needs: assigned_cards
SELECT virtual_card_id, invoice_id, smb_id, industry, card_network, issue_month, final_status,
       was_first_time_success, is_reissued_vc, invoice_had_reissue, hours_to_capture, amount,
       interchange_fee, decline_reason, chargeback_reason
FROM assigned_cards
