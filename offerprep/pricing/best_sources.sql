-- uses: dollar_prices, barcode_listings, screen_market
SELECT asin, barcode, supplier_id, offer_id, price_usd, bb::DECIMAL(38, 4) - fba_fee AS net_usd,
    net_usd - price_usd AS margin_usd
FROM dollar_prices JOIN barcode_listings USING (barcode) JOIN screen_market USING (asin)
WHERE price_usd > 0
QUALIFY row_number() OVER (PARTITION BY asin ORDER BY price_usd, supplier_id, barcode, net_usd) = 1
