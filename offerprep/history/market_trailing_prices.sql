-- uses: market_snapshots
WITH pairs AS (
    SELECT s.*, e.bb_current AS price, epoch_us(s.exported_at) - epoch_us(e.exported_at) AS age
    FROM market_snapshots s JOIN market_snapshots e ON e.asin = s.asin AND e.exported_at <= s.exported_at
)
SELECT snapshot_id, asin, exported_at,
    count(price) FILTER (age < 30 * 86400000000) AS priced_30,
    count(price) FILTER (age < 90 * 86400000000) AS priced_90,
    avg(price) FILTER (age < 30 * 86400000000) AS own_avg30,
    avg(price) FILTER (age < 90 * 86400000000) AS own_avg90,
    least(bb_current::DOUBLE, own_avg30, own_avg90) AS own_bb
FROM pairs GROUP BY snapshot_id, asin, exported_at, bb_current
