-- needs: card_milestones
SELECT m.virtual_card_id, m.invoice_id, m.smb_id, m.issued_at, m.authorized_at, m.captured_at,
       m.declined_at, m.expired_at, m.reissued_at, m.chargeback_at, m.amount, m.interchange_fee,
       m.decline_reason, m.chargeback_reason, m.event_count,
       m.reissued_at IS NOT NULL AS is_reissued_vc,
       coalesce(f.any_reissue, false) AS invoice_had_reissue,
       CAST(date_diff('microsecond', coalesce(m.issued_at, m.reissued_at), m.captured_at) AS DOUBLE) / 3600000000 AS hours_to_capture,
       CAST(date_diff('microsecond', coalesce(m.issued_at, m.reissued_at),
                      coalesce(m.captured_at, m.expired_at, m.declined_at)) AS DOUBLE) / 3600000000 AS vc_lifetime_hours,
       CASE WHEN m.chargeback_at IS NOT NULL THEN 'chargebacked'
            WHEN m.captured_at IS NOT NULL THEN 'captured'
            WHEN m.expired_at IS NOT NULL THEN 'expired'
            WHEN m.declined_at IS NOT NULL THEN 'declined'
            WHEN m.issued_at IS NOT NULL THEN 'in_flight'
            WHEN m.reissued_at IS NOT NULL THEN 'in_flight_post_reissue'
            ELSE 'unknown_orphan' END AS final_status,
       m.captured_at IS NOT NULL AND m.reissued_at IS NULL AS was_first_time_success,
       coalesce(m.issued_at, m.reissued_at) IS NULL AS is_orphan_vc
FROM card_milestones m
LEFT JOIN (SELECT invoice_id, bool_or(reissued_at IS NOT NULL) AS any_reissue
           FROM card_milestones WHERE invoice_id IS NOT NULL GROUP BY invoice_id) f
       ON f.invoice_id = m.invoice_id
