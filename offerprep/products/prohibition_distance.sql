-- uses: barcode_links, load_catalog
WITH RECURSIVE found(asin, hops, nearest_prohibited) USING KEY (asin) AS (
    SELECT DISTINCT asin, 0, asin FROM load_catalog WHERE prohibited = 1 AND asin IS NOT NULL
    UNION ALL
    SELECT onward.asin, min(hops) + 1, min(nearest_prohibited)
    FROM found JOIN barcode_links here USING (asin) JOIN barcode_links onward ON onward.barcode = here.barcode
    WHERE onward.asin NOT IN (SELECT asin FROM recurring.found)
    GROUP BY onward.asin
)
SELECT * FROM found
