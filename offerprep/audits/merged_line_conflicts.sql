-- uses: judged_lines
WITH merged AS (
    SELECT *, min(price) OVER (PARTITION BY offer_id, barcode) AS lowest FROM judged_lines WHERE kept AND has_stock
)
SELECT offer_id, barcode, count(*) AS line_count,
    count(DISTINCT nullif(lower(trim(description, $WHITE_SPACE)), '')) AS description_count,
    min(price) AS min_price, max(price) AS max_price, sum(m.qty)::DECIMAL(28, 3) AS qty,
    (sum(m.qty) FILTER (price = lowest))::DECIMAL(28, 3) AS qty_at_min_price
FROM merged m GROUP BY offer_id, barcode HAVING count(DISTINCT price) > 1 OR description_count > 1
