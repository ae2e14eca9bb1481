-- uses: parse_stock
SELECT offer_id, row_pos, qnty, rtrim(rtrim(qty::VARCHAR, '0'), '.') || if(qty_open, '+', '') AS qty_label
FROM parse_stock
