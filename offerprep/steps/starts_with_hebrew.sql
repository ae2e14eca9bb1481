SELECT offer_id, row_pos, description,
    unicode(trim(description, $WHITE_SPACE)) BETWEEN 1488 AND 1514 AS is_hebrew
FROM offer_lines
