-- uses: dedupe_listings, resolve_listings
WITH offered AS (
    SELECT barcode, asin, max(sent_at) AS last_offered_at FROM resolve_listings JOIN offer_files USING (offer_id)
    GROUP BY ALL
)
SELECT barcode, asin, sku, prohibited, if(catalog_row IS NULL, 'lookup', 'catalog') AS origin, last_offered_at
FROM dedupe_listings FULL JOIN offered USING (barcode, asin)
