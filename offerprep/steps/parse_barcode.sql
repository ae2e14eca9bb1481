-- uses: parse_offer_lines
SELECT offer_id, row_pos, l.barcode, p.barcode AS number FROM offer_lines l
JOIN parse_offer_lines p USING (offer_id, row_pos)
