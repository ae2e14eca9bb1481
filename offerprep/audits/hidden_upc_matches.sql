-- uses: barcode_cells, barcode_worklist, load_lookup_codes
WITH pieces AS (
    SELECT trim(asin, $WHITE_SPACE) AS asin, unnest(string_split(upc_codes, ',')) AS cell
    FROM lookup_listings l WHERE l.asin NOT IN $NULL_WORDS
)
SELECT DISTINCT barcode, asin, offer_count,
    barcode NOT IN (SELECT barcode FROM load_lookup_codes) AS otherwise_unresolved
FROM pieces
JOIN barcode_cells USING (cell)
JOIN barcode_worklist USING (barcode)
ANTI JOIN load_lookup_codes USING (barcode, asin)
WHERE asin <> ''
