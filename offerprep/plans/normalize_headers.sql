WITH headers AS (
    SELECT sheet_id, generate_subscripts(cells, 1)::INT AS column_pos, unnest(cells) AS header
    FROM sheet_rows WHERE row_pos = 1
),
named AS (
    SELECT headers.*, coalesce(field_name, nullif(lower(trim(header, $WHITE_SPACE)), '')) AS column_name
    FROM headers LEFT JOIN header_aliases ON header_text = nullif(lower(trim(header, $WHITE_SPACE)), '')
),
verdicts AS (
    SELECT sheet_id,
        CASE WHEN count(*) > count(DISTINCT column_name) THEN 'clash'
            WHEN count(*) FILTER (column_name IN ('barcode', 'description', 'price')) = 3 THEN 'ok' END AS verdict
    FROM named WHERE column_name IN ('barcode', 'description', 'price', 'qnty', 'brand') GROUP BY sheet_id
)
SELECT named.*, coalesce(verdict, 'missing') AS sheet_status FROM named LEFT JOIN verdicts USING (sheet_id)
