-- uses: parse_offer_lines, load_catalog, explode_barcodes
SELECT DISTINCT offer_id, row_pos, asin, exported_at, barcode
FROM parse_offer_lines
JOIN (SELECT offer_id, row_pos, loaded_at FROM offer_lines) USING (offer_id, row_pos)
JOIN explode_barcodes USING (barcode)
ANTI JOIN load_catalog USING (barcode)
WHERE abs(epoch_us(exported_at) - epoch_us(loaded_at)) <= 14 * 86400000000
