-- uses: prepare_offers, match_catalog
SELECT offer_id, row_pos, barcode, asin, brand, notes FROM prepare_offers JOIN match_catalog USING (offer_id, barcode)
