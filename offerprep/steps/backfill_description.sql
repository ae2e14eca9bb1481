-- uses: prepare_offers, resolve_listings
SELECT offer_id, row_pos, barcode, asin,
    coalesce(sku, first_value(description) OVER (PARTITION BY offer_id, barcode ORDER BY row_pos)) AS description
FROM prepare_offers JOIN resolve_listings USING (offer_id, barcode)
