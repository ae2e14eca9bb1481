-- uses: load_catalog
SELECT barcode, asin, count(*) AS row_count, min(catalog_row) AS first_row,
    first(coalesce(prohibited = 1, false) ORDER BY catalog_row) AS first_prohibited,
    count(DISTINCT coalesce(prohibited = 1, false)) = 2 AS flag_conflict, count(DISTINCT sku) AS sku_count
FROM load_catalog WHERE barcode IS NOT NULL AND asin IS NOT NULL GROUP BY barcode, asin HAVING count(*) > 1
