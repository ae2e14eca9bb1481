WITH contents AS (
    SELECT offer_id, count(*) AS line_count,
        list_sort(list([barcode, description, price, qnty, brand, lot, notes])) AS typed_lines
    FROM offer_lines GROUP BY offer_id
)
SELECT offer_id, supplier_id,
    first_value(offer_id) OVER (PARTITION BY supplier_id, typed_lines ORDER BY sent_at, offer_id) AS original_offer_id,
    line_count
FROM contents JOIN offer_files USING (offer_id)
QUALIFY offer_id <> original_offer_id
