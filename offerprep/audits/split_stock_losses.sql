-- uses: judged_lines
SELECT offer_id, barcode, count(*) AS line_count, sum(l.qty)::DECIMAL(28, 3) AS qty, min(price) AS min_price
FROM judged_lines l WHERE has_stock AND barcode IS NOT NULL AND NOT restricted
GROUP BY offer_id, barcode HAVING bool_and(low_stock) AND sum(l.qty) >= 20
