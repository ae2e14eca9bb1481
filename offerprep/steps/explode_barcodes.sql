-- uses: barcode_cells
WITH pieces AS (
    SELECT trim(asin, $WHITE_SPACE) AS asin, exported_at,
        unnest(string_split(if(ean_codes NOT IN $NULL_WORDS, ean_codes, upc_codes), ',')) AS cell
    FROM lookup_listings l WHERE l.asin NOT IN $NULL_WORDS
)
SELECT barcode, asin, exported_at FROM pieces JOIN barcode_cells USING (cell) WHERE asin <> ''
