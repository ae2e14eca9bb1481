-- uses: parse_price
SELECT offer_id, row_pos, price, coalesce(amount::VARCHAR, 'no price') AS price_label FROM parse_price
