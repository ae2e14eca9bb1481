-- The current market rows that name a listing, with their selling price and the tests that they pass.
SELECT * REPLACE (trim(m.asin, $WHITE_SPACE) AS asin), least(bb_current, bb_avg30, bb_avg90) AS bb,
    coalesce(rank_current < 250000 AND rank_avg30 < 250000, false) AS sells_well,
    sells_well AND bb IS NOT NULL AND fba_fee IS NOT NULL AS sellable
FROM market_listings m
WHERE m.asin NOT IN $NULL_WORDS AND trim(m.asin, $WHITE_SPACE) <> ''
