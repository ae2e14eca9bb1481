-- uses: parse_offer_lines
SELECT offer_id, row_pos, qnty, qty, qty_open FROM offer_lines JOIN parse_offer_lines USING (offer_id, row_pos)
