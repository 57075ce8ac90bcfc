-- needs: card_network_assign stg_interchange_rates
SELECT p.virtual_card_id, p.card_network, p.industry, p.amount,
       CAST(coalesce(r.rate_bps, 250) AS INTEGER) AS rate_bps,
       CAST(CAST(sign(CAST(p.amount * 100 AS HUGEINT) * coalesce(r.rate_bps, 250)) * ((2 * abs(CAST(p.amount * 100 AS HUGEINT) * coalesce(r.rate_bps, 250)) + 100) // 200) AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(16,4)) AS interchange_fee
FROM card_network_assign p
LEFT JOIN stg_interchange_rates r ON r.card_network = lower(p.card_network) AND r.industry = lower(p.industry)
