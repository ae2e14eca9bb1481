-- uses: filter_valid_barcodes
SELECT offer_id, v.barcode, row_pos, description, brand, lot, notes
FROM filter_valid_barcodes v JOIN offer_lines USING (offer_id, row_pos)
QUALIFY row_number() OVER (PARTITION BY offer_id, v.barcode ORDER BY row_pos) = 1
