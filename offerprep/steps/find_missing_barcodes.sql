-- uses: prepare_offers, load_catalog
SELECT DISTINCT barcode, offer_id FROM prepare_offers ANTI JOIN load_catalog USING (barcode)
