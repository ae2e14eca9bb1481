SELECT asin, ean_codes, upc_codes,
    CASE WHEN ean_codes NOT IN $NULL_WORDS THEN ean_codes WHEN upc_codes NOT IN $NULL_WORDS THEN upc_codes END AS codes
FROM lookup_listings
