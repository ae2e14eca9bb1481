-- uses: barcode_listings, load_catalog, screen_market
WITH listings AS (
    SELECT * FROM barcode_listings
    UNION ALL BY NAME
    SELECT DISTINCT barcode, 'catalog' AS origin
    FROM load_catalog ANTI JOIN barcode_listings USING (barcode) WHERE barcode IS NOT NULL
)
SELECT l.barcode, origin, l.asin, l.catalog_row, l.sku, size_ml, gender, product_type, weight_g, bb, fba_fee
FROM listings l
LEFT JOIN load_catalog c ON c.catalog_row = l.catalog_row
LEFT JOIN screen_market m ON m.asin = l.asin
