-- uses: parse_offer_lines
SELECT offer_id, row_pos, l.price, p.price AS amount FROM offer_lines l
JOIN parse_offer_lines p USING (offer_id, row_pos)
