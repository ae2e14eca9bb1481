-- uses: normalize_headers
WITH counted AS (
    SELECT column_name, count(DISTINCT sheet_id) AS sheet_count,
        count(DISTINCT sheet_id) FILTER (sheet_status = 'missing') AS blocked_sheets,
        count(DISTINCT sheet_id) FILTER (sheet_status = 'ok'
            AND sheet_id NOT IN (SELECT sheet_id FROM normalize_headers WHERE column_name = 'qnty')) AS stockless_sheets
    FROM normalize_headers
    WHERE column_name NOT IN ('barcode', 'description', 'price', 'qnty', 'brand')
    GROUP BY column_name
)
SELECT *, row_number() OVER (ORDER BY blocked_sheets DESC, sheet_count DESC, column_name) AS priority FROM counted
