-- uses: parse_offer_lines
WITH paired AS (
    SELECT supplier_id, has_stock, l AS typed, p AS parsed
    FROM offer_lines l JOIN parse_offer_lines p USING (offer_id, row_pos) JOIN offer_files USING (offer_id)
),
cells AS (
    SELECT supplier_id, 'barcode' AS field_name, typed.barcode AS cell, parsed.barcode IS NULL AS failed FROM paired
    UNION ALL SELECT supplier_id, 'price', typed.price, parsed.price IS NULL FROM paired
    UNION ALL SELECT supplier_id, 'qnty', typed.qnty, parsed.qty IS NULL FROM paired WHERE has_stock
),
commonest AS (
    SELECT supplier_id, field_name, cell AS top_unusable, count(*) AS frequency
    FROM cells WHERE failed AND cell IS NOT NULL GROUP BY supplier_id, field_name, cell
    QUALIFY row_number() OVER (PARTITION BY supplier_id, field_name ORDER BY count(*) DESC, cell) = 1
)
SELECT supplier_id, field_name, count(*) AS cell_count, count(*) - count(cell) AS null_cells,
    count(cell) FILTER (failed) AS unusable_cells, top_unusable, coalesce(frequency, 0) AS top_unusable_count
FROM cells LEFT JOIN commonest USING (supplier_id, field_name)
GROUP BY supplier_id, field_name, top_unusable, frequency
