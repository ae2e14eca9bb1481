-- uses: asin_worklist, market_rows
SELECT asin, if(max(exported_at) IS NULL, 'absent', 'stale') AS reason,
    max(exported_at) AS last_exported_at, offer_count
FROM asin_worklist LEFT JOIN market_rows USING (asin)
GROUP BY asin, offer_count
HAVING last_exported_at IS NULL OR last_exported_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
