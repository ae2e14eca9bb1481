-- uses: resolve_listings
SELECT asin, count(DISTINCT offer_id) AS offer_count, count(DISTINCT barcode) AS barcode_count,
    bool_and(origin = 'lookup') AS recovered_only
FROM resolve_listings GROUP BY asin
