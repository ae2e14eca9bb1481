-- Every text that stands for a barcode somewhere, with its number if that is whole and not zero.
WITH texts AS (
    SELECT barcode AS cell FROM offer_lines
    UNION SELECT barcode FROM catalog_listings
    UNION SELECT unnest(string_split(ean_codes, ',')) FROM lookup_listings
    UNION SELECT unnest(string_split(upc_codes, ',')) FROM lookup_listings
),
numbers AS (
    SELECT cell, TRY_CAST(trim(cell, $WHITE_SPACE) AS DECIMAL(38, 19)) AS number
    FROM texts
    WHERE regexp_full_match(trim(cell, $WHITE_SPACE), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)
SELECT cell, TRY_CAST(number AS BIGINT) AS barcode
FROM numbers
WHERE number = trunc(number) AND TRY_CAST(number AS BIGINT) <> 0
