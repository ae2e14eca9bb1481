-- uses: prepare_offers, barcode_listings
SELECT * FROM (SELECT DISTINCT offer_id, barcode FROM prepare_offers) JOIN barcode_listings USING (barcode)
