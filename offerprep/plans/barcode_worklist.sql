-- uses: prepare_offers, load_catalog
SELECT barcode, count(DISTINCT offer_id) AS offer_count
FROM prepare_offers ANTI JOIN load_catalog USING (barcode) GROUP BY barcode
