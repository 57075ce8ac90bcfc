-- needs:
SELECT rate_id, lower(card_network) AS card_network, lower(industry) AS industry, rate_bps,
       CAST(rate_bps AS DECIMAL(18,0)) * 0.0001 AS rate_decimal, effective_from
FROM raw_interchange_rates
