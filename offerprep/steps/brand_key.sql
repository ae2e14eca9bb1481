SELECT offer_id, row_pos, brand, nullif(lower(trim(brand, $WHITE_SPACE)), '') AS brand_key FROM offer_lines
