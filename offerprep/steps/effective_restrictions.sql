-- uses: flag_restricted_brands
SELECT r.brand, count(*) FILTER (restricted) AS dropped_lines, count(*) FILTER (NOT restricted) AS spared_lines
FROM (SELECT DISTINCT brand FROM restricted_brands WHERE brand IS NOT NULL) r
LEFT JOIN flag_restricted_brands ON brand_key = r.brand
GROUP BY r.brand
