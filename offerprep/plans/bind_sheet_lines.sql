-- uses: normalize_headers
WITH named_cells AS (
    SELECT sheet_id, row_pos, column_pos, column_name,
        CASE WHEN cells[column_pos] NOT IN $NULL_WORDS THEN cells[column_pos] END AS cell
    FROM sheet_rows JOIN normalize_headers USING (sheet_id)
    WHERE row_pos > 1 AND sheet_status = 'ok' AND column_name IS NOT NULL
)
SELECT sheet_id, row_pos,
    max(cell) FILTER (column_name = 'barcode') AS barcode,
    max(cell) FILTER (column_name = 'description') AS description,
    max(cell) FILTER (column_name = 'price') AS price,
    max(cell) FILTER (column_name = 'qnty') AS qnty,
    max(cell) FILTER (column_name = 'brand') AS brand,
    bool_or(column_name = 'qnty') AS has_stock,
    bool_or(column_name = 'brand') AS has_brand,
    coalesce(list(column_name || '=' || cell ORDER BY column_pos) FILTER (
        cell IS NOT NULL AND column_name NOT IN ('barcode', 'description', 'price', 'qnty', 'brand')), []) AS extras
FROM named_cells GROUP BY sheet_id, row_pos HAVING count(cell) > 0
