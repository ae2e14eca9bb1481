-- uses: judged_lines
SELECT offer_id, row_pos, has_stock, qty FROM judged_lines WHERE NOT low_stock
