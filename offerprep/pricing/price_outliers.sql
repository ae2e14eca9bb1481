-- uses: offer_quotes
WITH medians AS (
    SELECT barcode, currency, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, count(*) AS quote_count
    FROM offer_quotes GROUP BY barcode, currency HAVING count(*) >= 5
)
SELECT offer_id, barcode, currency, price, median_price, quote_count,
    if(price > median_price, 'high', 'low') AS direction
FROM offer_quotes JOIN medians USING (barcode, currency)
WHERE price > 3 * median_price::DECIMAL(30, 4) OR 3 * price::DECIMAL(30, 4) < median_price
