-- uses: market_snapshots
SELECT asin, snapshot_id, exported_at, rank_current, rank_avg30, bb, fba_fee, sellable FROM market_snapshots
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY exported_at DESC, snapshot_id DESC) = 1
