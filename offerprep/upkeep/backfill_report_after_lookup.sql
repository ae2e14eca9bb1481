-- uses: sourcing_report, resolve_listings, load_lookup_codes
SELECT offer_id, row_pos, barcode, asin, description, qnty, price, fba_fee, bb,
    origin = 'lookup' AND first_exported_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS backfilled
FROM sourcing_report JOIN resolve_listings USING (offer_id, barcode, asin)
LEFT JOIN load_lookup_codes USING (barcode, asin)
