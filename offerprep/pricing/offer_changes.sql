-- uses: parse_offer_lines
WITH contents AS (
    SELECT offer_id AS source, barcode, min(price) AS price FROM parse_offer_lines WHERE barcode IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT offer_id, lag(offer_id) OVER (PARTITION BY supplier_id ORDER BY sent_at, offer_id) AS previous_offer_id
    FROM offer_files QUALIFY previous_offer_id IS NOT NULL
)
SELECT offer_id, barcode, previous_offer_id,
    CASE WHEN earlier.source IS NULL THEN 'added' WHEN later.source IS NULL THEN 'removed'
        ELSE 'repriced' END AS change_kind,
    earlier.price AS old_price, later.price AS new_price
FROM (FROM steps JOIN contents ON source = previous_offer_id) earlier
FULL JOIN (FROM steps JOIN contents ON source = offer_id) later USING (offer_id, previous_offer_id, barcode)
WHERE change_kind <> 'repriced' OR old_price IS DISTINCT FROM new_price
