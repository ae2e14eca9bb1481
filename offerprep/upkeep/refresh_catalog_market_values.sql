-- uses: clean_asin, market_rows
WITH newest AS (
    SELECT * FROM market_rows WHERE bb IS NOT NULL AND fba_fee IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY exported_at DESC, bb, fba_fee) = 1
)
SELECT catalog_row, cleaned AS asin, coalesce(n.bb, old_bb) AS bb,
    coalesce(n.fba_fee, old_fba_fee) AS fba_fee, exported_at,
    CASE WHEN n.asin IS NULL THEN 'no_data'
        WHEN n.bb = old_bb AND n.fba_fee = old_fba_fee THEN 'unchanged' ELSE 'updated' END AS outcome
FROM catalog_listings JOIN clean_asin USING (catalog_row) LEFT JOIN newest n ON n.asin = cleaned
