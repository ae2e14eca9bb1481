-- uses: listing_margins
WITH best AS (
    SELECT * FROM listing_margins WHERE margin_usd > 0
    QUALIFY row_number() OVER (PARTITION BY offer_id, asin ORDER BY margin_usd DESC, row_pos) = 1
)
SELECT offer_id, (row_number() OVER (PARTITION BY offer_id ORDER BY margin_usd DESC, asin))::INT AS place,
    asin, row_pos, barcode, margin_usd
FROM best QUALIFY place <= 10
