-- uses: find_missing_barcodes, load_lookup_codes
SELECT barcode, offer_id, asin FROM find_missing_barcodes JOIN load_lookup_codes USING (barcode)
