-- uses: sourcing_report
SELECT offer_id, row_pos, barcode, asin, description, qnty, price, fba_fee, bb, brand, lot FROM sourcing_report
