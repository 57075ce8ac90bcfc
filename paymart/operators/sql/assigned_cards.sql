-- needs: fct_payment_lifecycle dim_smb
SELECT l.virtual_card_id, l.invoice_id, l.smb_id, s.industry,
       CASE WHEN position(substr(md5(l.virtual_card_id), 8, 1) IN '02468ace') > 0 THEN 'visa' ELSE 'mastercard' END AS card_network,
       CAST(date_trunc('month', coalesce(l.issued_at, l.reissued_at)) AS DATE) AS issue_month,
       l.final_status, l.was_first_time_success, l.is_reissued_vc, l.invoice_had_reissue,
       l.hours_to_capture, l.amount, l.interchange_fee, l.decline_reason, l.chargeback_reason,
       date_diff('microsecond', coalesce(l.issued_at, l.reissued_at), l.captured_at) AS capture_micros
FROM fct_payment_lifecycle l JOIN dim_smb s ON s.smb_id = l.smb_id
WHERE coalesce(l.issued_at, l.reissued_at) IS NOT NULL
