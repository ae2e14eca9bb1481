-- uses: judged_lines, barcode_listings, market_rows
WITH stocks AS (SELECT unnest([0, 10, 20, 50, 100]) AS min_stock),
settings AS (SELECT min_stock, unnest([50000, 100000, 250000, 500000]) AS max_rank FROM stocks),
prepared AS (
    SELECT DISTINCT min_stock, max_rank, offer_id, barcode, if(has_stock, NULL, row_pos) AS unmerged
    FROM judged_lines JOIN settings ON NOT has_stock OR qty IS NULL OR qty >= min_stock
    WHERE NOT restricted
),
reported AS (
    SELECT prepared.*, asin
    FROM prepared JOIN barcode_listings USING (barcode) JOIN market_rows USING (asin)
    WHERE rank_current < max_rank AND rank_avg30 < max_rank AND bb IS NOT NULL AND fba_fee IS NOT NULL
)
SELECT min_stock, max_rank, count(asin) AS report_rows, count(DISTINCT offer_id) AS offer_count,
    count(DISTINCT barcode) AS barcode_count, count(DISTINCT asin) AS asin_count
FROM settings LEFT JOIN reported USING (min_stock, max_rank) GROUP BY min_stock, max_rank
