-- uses: offer_quotes
SELECT * FROM offer_quotes
QUALIFY row_number() OVER (PARTITION BY supplier_id, barcode ORDER BY sent_at DESC, offer_id DESC) = 1
