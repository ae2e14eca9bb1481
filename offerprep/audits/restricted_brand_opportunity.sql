-- uses: judged_lines, barcode_listings, screen_market
SELECT brand_key, count(DISTINCT (offer_id, row_pos)) AS line_count, count(DISTINCT supplier_id) AS supplier_count,
    count(DISTINCT barcode) AS barcode_count, count(DISTINCT asin) AS sellable_asins
FROM judged_lines LEFT JOIN (FROM barcode_listings SEMI JOIN screen_market USING (asin)) USING (barcode)
WHERE restricted AND barcode IS NOT NULL AND NOT low_stock
GROUP BY brand_key
