-- uses: barcode_cells
WITH texts AS (
    SELECT *,
        trim(replace(replace(replace(price, chr(8207), ''), ',', '.'), chr(160) || '₪', ''), $WHITE_SPACE) AS amount,
        trim(trim(trim(qnty, $WHITE_SPACE), '+'), $WHITE_SPACE) AS stock
    FROM offer_lines
)
SELECT offer_id, row_pos, b.barcode,
    CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(amount AS DECIMAL(18, 4)) END AS price,
    CASE WHEN regexp_full_match(stock, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN nullif(TRY_CAST(stock AS DECIMAL(18, 3)), -1) END AS qty,
    coalesce(ends_with(trim(qnty, $WHITE_SPACE), '+'), false) AS qty_open
FROM texts t LEFT JOIN barcode_cells b ON b.cell = t.barcode
