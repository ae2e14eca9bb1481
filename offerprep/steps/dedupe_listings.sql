-- uses: load_catalog
SELECT barcode, asin, * EXCLUDE (barcode, asin) FROM load_catalog WHERE barcode IS NOT NULL AND asin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY barcode, asin ORDER BY catalog_row) = 1
