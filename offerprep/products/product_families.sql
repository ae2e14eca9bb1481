-- uses: barcode_links
WITH RECURSIVE reached(barcode, source) AS (
    SELECT barcode, min(barcode) OVER (PARTITION BY asin) FROM barcode_links
    UNION
    SELECT onward.barcode, source
    FROM reached JOIN barcode_links here USING (barcode) JOIN barcode_links onward ON onward.asin = here.asin
    WHERE source < onward.barcode
),
members AS (SELECT barcode, min(source) AS family_barcode FROM reached GROUP BY barcode),
sizes AS (
    SELECT family_barcode, count(DISTINCT barcode) AS barcode_count, count(DISTINCT asin) AS asin_count
    FROM members JOIN barcode_links USING (barcode) GROUP BY family_barcode
)
SELECT * FROM members JOIN sizes USING (family_barcode)
