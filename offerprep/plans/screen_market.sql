-- uses: market_rows
SELECT asin, rank_current, rank_avg30, bb, fba_fee FROM market_rows WHERE sellable
