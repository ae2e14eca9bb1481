-- Each offer's lowest price above zero for a barcode.
-- uses: prepare_offers
SELECT supplier_id, barcode, min(price) AS price, currency, offer_id, sent_at
FROM prepare_offers p JOIN offer_files USING (offer_id) WHERE p.price > 0 GROUP BY ALL
