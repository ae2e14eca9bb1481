-- uses: prepare_offers, resolve_listings, screen_market, load_catalog
WITH described AS (
    SELECT *, first_value(description) OVER (PARTITION BY offer_id, barcode ORDER BY row_pos) AS first_description
    FROM prepare_offers
)
SELECT offer_id, row_pos, p.barcode, r.asin, coalesce(r.sku, first_description) AS description, size_ml,
    qty_label AS qnty, coalesce(price::VARCHAR, 'no price') AS price, fba_fee, bb, gender, product_type, weight_g,
    p.brand, NULL::DECIMAL(18, 4) AS target, lot, NULL::DECIMAL(18, 4) AS cost, p.notes
FROM described p
JOIN resolve_listings r USING (offer_id, barcode)
JOIN screen_market USING (asin)
LEFT JOIN load_catalog USING (catalog_row)
