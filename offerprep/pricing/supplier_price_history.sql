-- uses: offer_quotes
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER sent
        OR currency IS DISTINCT FROM lag(currency) OVER sent AS changed
    FROM offer_quotes WINDOW sent AS (PARTITION BY supplier_id, barcode ORDER BY sent_at, offer_id)
),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY supplier_id, barcode ORDER BY sent_at, offer_id))::INT AS version_no
    FROM marked
)
SELECT supplier_id, barcode, version_no, price, currency, min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY supplier_id, barcode ORDER BY version_no) AS valid_to, count(*) AS quote_count
FROM numbered GROUP BY supplier_id, barcode, version_no, price, currency
