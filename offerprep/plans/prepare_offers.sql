-- uses: judged_lines
WITH merged AS (
    SELECT offer_id, min(row_pos) AS row_pos, barcode, arg_min(description, row_pos) AS description,
        min(price) AS price, sum(qty) AS qty, bool_or(qty_open) AS qty_open,
        arg_min_null(brand, row_pos) AS brand, arg_min_null(lot, row_pos) AS lot,
        arg_min_null(notes, row_pos) AS notes, count(*) AS line_count
    FROM judged_lines WHERE kept AND has_stock GROUP BY offer_id, barcode
    UNION ALL
    SELECT offer_id, row_pos, barcode, description, price, NULL, false, brand, lot, notes, 1
    FROM judged_lines WHERE kept AND NOT has_stock
)
SELECT offer_id, row_pos, barcode, description, price, qty::DECIMAL(28, 3) AS qty, qty_open,
    rtrim(rtrim(qty::VARCHAR, '0'), '.') || if(qty_open, '+', '') AS qty_label, brand, lot, notes, line_count
FROM merged
