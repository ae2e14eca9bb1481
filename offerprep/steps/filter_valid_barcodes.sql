-- uses: parse_offer_lines
SELECT offer_id, row_pos, barcode FROM parse_offer_lines WHERE barcode IS NOT NULL
