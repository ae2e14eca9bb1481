-- The price book at the latest exchange rates.
-- uses: supplier_price_book
SELECT barcode, supplier_id, offer_id, round(price::DECIMAL(30, 4) * rate, 4)::DECIMAL(38, 4) AS price_usd
FROM supplier_price_book
JOIN (SELECT currency, arg_max(usd_per_unit, rate_date) AS rate FROM exchange_rates GROUP BY currency) USING (currency)
