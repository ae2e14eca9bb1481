-- uses: resolve_listings, market_snapshots
SELECT offer_id, barcode, asin, snapshot_id, exported_at, bb, fba_fee
FROM resolve_listings JOIN offer_files USING (offer_id) JOIN market_snapshots USING (asin)
WHERE exported_at <= received_at
QUALIFY row_number() OVER (PARTITION BY offer_id, barcode, asin ORDER BY exported_at DESC, snapshot_id DESC) = 1
    AND sellable
