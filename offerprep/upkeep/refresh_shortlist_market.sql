-- uses: resolve_listings, market_snapshots, stream_market_latest
WITH at_cutoff AS (
    SELECT * FROM market_snapshots WHERE exported_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY exported_at DESC, snapshot_id DESC) = 1
)
SELECT offer_id, barcode, asin,
    CASE WHEN earlier.bb IS NULL THEN 'entered' WHEN later.bb IS NULL THEN 'left' ELSE 'repriced' END AS change_kind,
    earlier.bb AS old_bb, later.bb AS new_bb, earlier.fba_fee AS old_fba_fee, later.fba_fee AS new_fba_fee
FROM (FROM resolve_listings JOIN at_cutoff USING (asin) WHERE sellable) earlier
FULL JOIN (FROM resolve_listings JOIN stream_market_latest USING (asin) WHERE sellable) later
    USING (offer_id, barcode, asin)
WHERE old_bb IS DISTINCT FROM new_bb OR old_fba_fee IS DISTINCT FROM new_fba_fee
