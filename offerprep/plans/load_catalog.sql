-- uses: barcode_cells, clean_asin
SELECT catalog_row, b.barcode, a.cleaned AS asin,
    CASE WHEN sku NOT IN $NULL_WORDS THEN sku END AS sku,
    prohibited, size_ml,
    CASE WHEN gender NOT IN $NULL_WORDS THEN gender END AS gender,
    CASE WHEN product_type NOT IN $NULL_WORDS THEN product_type END AS product_type,
    weight_g,
    CASE WHEN brand NOT IN $NULL_WORDS THEN brand END AS brand,
    CASE WHEN notes NOT IN $NULL_WORDS THEN notes END AS notes
FROM catalog_listings c JOIN clean_asin a USING (catalog_row) LEFT JOIN barcode_cells b ON b.cell = c.barcode
