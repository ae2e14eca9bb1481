SELECT asin, bb_current, bb_avg30, bb_avg90, list_min([bb_current, bb_avg30, bb_avg90]) AS bb FROM market_listings
