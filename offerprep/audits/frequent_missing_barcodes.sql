-- uses: parse_offer_lines, load_catalog
SELECT barcode, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM parse_offer_lines ANTI JOIN load_catalog USING (barcode)
WHERE barcode IS NOT NULL
GROUP BY barcode
QUALIFY line_estimate * 1000 >= total_lines
