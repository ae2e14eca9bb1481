-- uses: dollar_prices
SELECT *, lead(supplier_id) OVER by_price AS next_supplier_id, lead(price_usd) OVER by_price AS next_price_usd,
    count(*) OVER (PARTITION BY barcode) AS supplier_count
FROM dollar_prices
WINDOW by_price AS (PARTITION BY barcode ORDER BY price_usd, supplier_id)
QUALIFY row_number() OVER by_price = 1
