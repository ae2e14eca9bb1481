SELECT offer_id, row_pos, description,
    nullif(lower(regexp_extract(description, '[^' || $WHITE_SPACE || ']+')), '') AS brand
FROM offer_lines
