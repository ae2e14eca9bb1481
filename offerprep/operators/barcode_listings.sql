-- Every barcode's permitted listings, offered or not.
-- uses: load_catalog, load_lookup_codes
SELECT barcode, asin, 'catalog' AS origin, catalog_row, sku
FROM load_catalog WHERE barcode IS NOT NULL AND asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY barcode, asin ORDER BY catalog_row) = 1 AND prohibited IS DISTINCT FROM 1
UNION ALL
SELECT barcode, asin, 'lookup', NULL, NULL FROM load_lookup_codes ANTI JOIN load_catalog USING (barcode)
