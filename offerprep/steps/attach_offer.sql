-- uses: prepare_offers, resolve_listings
SELECT offer_id, row_pos, barcode, asin, origin, price, qty, qty_open
FROM prepare_offers JOIN resolve_listings USING (offer_id, barcode)
