-- uses: build_listing_index, market_rows, stream_market_latest
WITH pairs AS (SELECT DISTINCT * EXCLUDE (bb, fba_fee) FROM build_listing_index),
last_values AS (
    SELECT asin, bb, fba_fee FROM market_rows WHERE sellable
    UNION ALL
    SELECT asin, bb, fba_fee FROM stream_market_latest ANTI JOIN market_rows USING (asin)
    WHERE sellable AND asin IN (SELECT asin FROM pairs WHERE origin = 'catalog')
)
SELECT p.*, bb, fba_fee FROM pairs p LEFT JOIN last_values v ON v.asin = p.asin
