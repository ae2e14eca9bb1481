-- uses: brand_from_first_token, brand_from_hyphen
WITH branded AS (
    SELECT offer_id, row_pos,
        CASE WHEN has_brand THEN l.brand WHEN brand_rule = 'hyphen' THEN h.brand ELSE t.brand END AS brand
    FROM offer_lines l
    JOIN offer_files USING (offer_id)
    JOIN brand_from_first_token t USING (offer_id, row_pos)
    JOIN brand_from_hyphen h USING (offer_id, row_pos)
),
keyed AS (SELECT *, nullif(lower(trim(brand, $WHITE_SPACE)), '') AS brand_key FROM branded),
allowed AS (SELECT offer_id, lower(unnest(allowed_brands)) AS brand FROM offer_files)
SELECT offer_id, row_pos, brand, brand_key,
    EXISTS (FROM restricted_brands r WHERE r.brand = k.brand_key)
        AND NOT EXISTS (FROM allowed a WHERE a.offer_id = k.offer_id AND a.brand = k.brand_key) AS restricted
FROM keyed k
