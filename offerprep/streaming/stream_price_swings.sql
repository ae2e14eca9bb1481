-- uses: market_snapshots
SELECT asin, date_trunc('week', exported_at AT TIME ZONE 'UTC')::DATE AS week_start, count(*) AS snapshot_count,
    min(bb_current) AS low_price, max(bb_current) AS high_price
FROM market_snapshots WHERE bb_current > 0 GROUP BY asin, week_start
HAVING low_price <= 0.8 * high_price::DECIMAL(30, 4)
