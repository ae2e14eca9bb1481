-- uses: shortlist_backtest, report_as_of_receipt, prepare_offers
WITH rated AS (
    SELECT offer_id, supplier_id, arg_max(usd_per_unit, rate_date) AS rate
    FROM offer_files o
    JOIN exchange_rates r ON r.currency = o.currency AND rate_date <= (sent_at AT TIME ZONE 'UTC')::DATE
    GROUP BY offer_id, supplier_id
)
SELECT offer_id, supplier_id, barcode, asin,
    (round(price::DECIMAL(30, 4) * rate, 4) + fba_fee)::DECIMAL(38, 4) AS break_even_usd,
    b.bb - break_even_usd AS expected_margin_usd,
    low_price - break_even_usd AS worst_margin_usd,
    CASE WHEN low_price IS NULL THEN 'unobserved' WHEN worst_margin_usd >= 0 THEN 'safe'
        WHEN round(mean_price - break_even_usd, 9) >= 0 THEN 'dipped' ELSE 'lost' END AS margin_outcome,
    period_complete
FROM shortlist_backtest b
JOIN report_as_of_receipt USING (offer_id, barcode, asin)
JOIN (SELECT offer_id, barcode, min(price) AS price FROM prepare_offers WHERE price > 0 GROUP BY ALL)
    USING (offer_id, barcode)
JOIN rated USING (offer_id)
WHERE expected_margin_usd > 0
