-- uses: parse_offer_lines
SELECT offer_id, count(*) AS line_count, count(barcode) AS coded_lines, count(DISTINCT barcode) AS barcode_count,
    coded_lines = barcode_count AS all_unique
FROM parse_offer_lines GROUP BY offer_id
