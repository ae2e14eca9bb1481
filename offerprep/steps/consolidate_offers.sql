-- uses: judged_lines
SELECT offer_id, barcode, min(row_pos) AS row_pos, arg_min(description, row_pos) AS description, min(price) AS price,
    sum(qty)::DECIMAL(28, 3) AS qty, bool_or(qty_open) AS qty_open, count(*) AS line_count
FROM judged_lines WHERE barcode IS NOT NULL AND has_stock GROUP BY offer_id, barcode
UNION ALL
SELECT offer_id, barcode, row_pos, description, price, NULL, false, 1
FROM judged_lines WHERE barcode IS NOT NULL AND NOT has_stock
