-- uses: judged_lines, load_catalog, barcode_listings, market_rows
WITH listed AS (SELECT barcode, sells_well, sellable FROM barcode_listings JOIN market_rows USING (asin))
SELECT offer_id, row_pos, barcode,
    CASE WHEN barcode IS NULL THEN 'bad_barcode'
        WHEN restricted THEN 'restricted'
        WHEN low_stock THEN 'low_stock'
        WHEN barcode IN (SELECT barcode FROM listed WHERE sellable) THEN 'reported'
        WHEN barcode IN (SELECT barcode FROM listed WHERE sells_well) THEN 'incomplete_market'
        WHEN barcode IN (SELECT barcode FROM listed) THEN 'slow_seller'
        WHEN barcode IN (SELECT barcode FROM barcode_listings) THEN 'no_market_data'
        WHEN barcode IN (SELECT barcode FROM load_catalog) THEN 'no_permitted_listing'
        ELSE 'unmatched' END AS outcome
FROM judged_lines
