-- uses: line_outcomes
WITH dated AS (
    SELECT *, date_trunc('month', sent_at AT TIME ZONE 'UTC')::DATE AS sent_month
    FROM line_outcomes JOIN offer_files USING (offer_id)
)
SELECT CASE WHEN supplier_id IS NULL THEN 'all' WHEN sent_month IS NULL THEN 'supplier' ELSE 'month' END AS grain,
    supplier_id, sent_month, count(DISTINCT offer_id) AS offer_count, count(*) AS line_count,
    count(*) FILTER (outcome = 'bad_barcode') AS bad_barcode_lines,
    count(*) FILTER (outcome = 'restricted') AS restricted_lines,
    count(*) FILTER (outcome = 'low_stock') AS low_stock_lines,
    count(*) FILTER (outcome IN ('unmatched', 'no_permitted_listing')) AS unlisted_lines,
    count(*) FILTER (outcome IN ('no_market_data', 'slow_seller', 'incomplete_market')) AS market_lines,
    count(*) FILTER (outcome = 'reported') AS reported_lines,
    count(DISTINCT barcode) FILTER (outcome = 'reported') AS reported_barcodes,
    reported_lines / nullif(line_count, 0) AS reported_share
FROM dated GROUP BY ROLLUP (supplier_id, sent_month)
