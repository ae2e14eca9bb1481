-- uses: sourcing_report, resolve_listings, load_catalog
SELECT s.barcode, s.asin, origin, min(c.catalog_row) AS prohibiting_row,
    coalesce(bool_or(c.barcode = s.barcode), false) AS same_barcode, count(DISTINCT offer_id) AS offer_count
FROM sourcing_report s
JOIN resolve_listings USING (offer_id, barcode, asin)
JOIN load_catalog c ON c.asin = s.asin AND c.prohibited = 1
GROUP BY s.barcode, s.asin, origin
