-- uses: sourcing_report, prepare_offers
WITH proceeds AS (
    SELECT offer_id, row_pos, asin, min(bb::DECIMAL(30, 4) - fba_fee)::DECIMAL(38, 4) AS net_usd
    FROM sourcing_report GROUP BY ALL
),
rated AS (
    SELECT offer_id, arg_max(usd_per_unit, rate_date) AS rate
    FROM offer_files o
    JOIN exchange_rates r ON r.currency = o.currency AND rate_date <= (sent_at AT TIME ZONE 'UTC')::DATE
    GROUP BY offer_id
)
SELECT offer_id, row_pos, asin, barcode, net_usd, round(price::DECIMAL(30, 4) * rate, 4)::DECIMAL(38, 4) AS price_usd,
    net_usd - price_usd AS margin_usd, margin_usd::DOUBLE / nullif(price_usd, 0)::DOUBLE AS roi
FROM proceeds JOIN prepare_offers USING (offer_id, row_pos) LEFT JOIN rated USING (offer_id)
WHERE price > 0
