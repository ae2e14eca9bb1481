-- uses: resolve_listings
SELECT DISTINCT barcode, asin, catalog_row, sku, origin FROM resolve_listings
