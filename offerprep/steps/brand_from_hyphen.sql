-- uses: starts_with_hebrew
SELECT offer_id, row_pos, description,
    nullif(lower(trim(string_split(description, '-')[if(is_hebrew, -1, 1)], $WHITE_SPACE)), '') AS brand
FROM starts_with_hebrew
