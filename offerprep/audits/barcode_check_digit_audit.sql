-- uses: parse_offer_lines, load_catalog
WITH counted AS (
    SELECT barcode, count(*) AS line_count, count(DISTINCT offer_id) AS offer_count
    FROM parse_offer_lines WHERE barcode IS NOT NULL GROUP BY barcode
),
digits AS (
    SELECT barcode, unnest(range(1, 14)) AS place FROM counted WHERE barcode BETWEEN 0 AND 99999999999999
),
corrections AS (
    SELECT barcode, barcode - barcode % 10
        + (10 - sum(lpad(barcode::VARCHAR, 14, '0')[place]::INT * if(place % 2 = 1, 3, 1)) % 10)::BIGINT % 10
            AS corrected
    FROM digits GROUP BY barcode
)
SELECT barcode, if(corrected IS NULL, 'out_of_range', 'check_digit') AS problem, corrected,
    EXISTS (FROM load_catalog c WHERE c.barcode = corrected) AS corrected_in_catalog, line_count, offer_count
FROM counted LEFT JOIN corrections USING (barcode)
WHERE corrected IS DISTINCT FROM barcode
