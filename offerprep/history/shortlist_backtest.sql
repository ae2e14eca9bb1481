-- uses: report_as_of_receipt, market_snapshots
SELECT offer_id, barcode, r.asin, r.bb,
    count(s.snapshot_id) AS followup_count,
    count(*) FILTER (s.sells_well) AS selling_count,
    sum(s.bb_current)::DOUBLE / count(s.bb_current) AS mean_price,
    min(s.bb_current) AS low_price,
    CASE WHEN count(s.bb_current) = 0 THEN 'unobserved' WHEN sum(s.bb_current - r.bb::DECIMAL(38, 4)) >= 0 THEN 'held'
        ELSE 'fell' END AS price_outcome,
    (SELECT max(exported_at) FROM market_snapshots) >= received_at + INTERVAL 720 HOURS AS period_complete
FROM report_as_of_receipt r
JOIN offer_files USING (offer_id)
LEFT JOIN market_snapshots s
    ON s.asin = r.asin AND s.exported_at > received_at AND s.exported_at <= received_at + INTERVAL 720 HOURS
GROUP BY offer_id, barcode, r.asin, r.bb, received_at
