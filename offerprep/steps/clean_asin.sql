SELECT catalog_row, asin,
    CASE WHEN asin NOT IN $NULL_WORDS THEN nullif(trim(asin, $WHITE_SPACE), '') END AS cleaned
FROM catalog_listings
