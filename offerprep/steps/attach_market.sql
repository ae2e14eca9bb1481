-- uses: resolve_listings, screen_market
SELECT offer_id, barcode, asin, fba_fee, bb FROM resolve_listings JOIN screen_market USING (asin)
