-- Every pair of barcode and ASIN that the catalog or the lookup has.
-- uses: load_catalog, load_lookup_codes
SELECT barcode, asin FROM load_catalog WHERE barcode IS NOT NULL AND asin IS NOT NULL
UNION
SELECT barcode, asin FROM load_lookup_codes
