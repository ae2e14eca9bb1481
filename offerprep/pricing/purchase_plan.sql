-- uses: best_sources
SELECT row_number() OVER by_return AS place, asin, barcode, supplier_id, price_usd, margin_usd,
    sum(20 * price_usd) OVER by_return AS spent_usd, spent_usd <= 100000 AS funded
FROM best_sources
WHERE margin_usd > 0
WINDOW by_return AS (ORDER BY (margin_usd * 10000)::DOUBLE / (price_usd * 10000)::DOUBLE DESC, asin)
