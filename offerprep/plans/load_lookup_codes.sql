-- uses: explode_barcodes
SELECT barcode, asin, count(*) AS mention_count, min(exported_at) AS first_exported_at
FROM explode_barcodes GROUP BY barcode, asin
