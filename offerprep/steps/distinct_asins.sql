-- uses: resolve_listings
SELECT DISTINCT asin FROM resolve_listings
