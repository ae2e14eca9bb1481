-- uses: resolve_listings
SELECT barcode, offer_id, asin, catalog_row, sku FROM resolve_listings WHERE origin = 'catalog'
