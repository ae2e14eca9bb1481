-- uses: judged_lines
SELECT offer_id, barcode, sum(coalesce(l.qty, -1))::DECIMAL(28, 3) AS legacy_qty, sum(l.qty)::DECIMAL(28, 3) AS qty,
    bool_or(qty_open) AS qty_open, count(*) - count(l.qty) AS unknown_lines, count(*) AS line_count
FROM judged_lines l WHERE has_stock AND barcode IS NOT NULL AND NOT low_stock GROUP BY offer_id, barcode
