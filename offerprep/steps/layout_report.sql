-- uses: sourcing_report, prepare_offers
SELECT offer_id, row_pos, s.barcode, asin, p.description, qnty, s.price, fba_fee, bb, target, cost
FROM sourcing_report s JOIN prepare_offers p USING (offer_id, row_pos)
