-- uses: flag_restricted_brands
SELECT offer_id, row_pos, brand FROM flag_restricted_brands WHERE NOT restricted
