-- The report under each offer's own options, and without restrictions and lookup.
-- uses: judged_lines, barcode_listings, market_rows, load_catalog
WITH settings AS (
    SELECT 'own' AS setting, offer_id, has_brand, coalesce(min_stock, 20) AS min_stock,
        coalesce(max_rank, 250000) AS max_rank, coalesce(use_lookup, true) AS use_lookup,
        coalesce(drop_restricted, false) AS drop_restricted
    FROM offer_files
    UNION ALL
    SELECT 'catalog_only', offer_id, has_brand, 20, 250000, false, false FROM offer_files
),
merged AS (
    SELECT setting, offer_id, barcode, min(row_pos) AS first_pos, arg_min(description, row_pos) AS description,
        min(price) AS price,
        rtrim(rtrim(sum(if(has_stock, qty, NULL))::VARCHAR, '0'), '.') || if(bool_or(qty_open), '+', '') AS qnty,
        arg_min_null(brand, row_pos) AS brand, arg_min_null(lot, row_pos) AS lot, arg_min_null(notes, row_pos) AS notes
    FROM judged_lines JOIN settings USING (offer_id)
    WHERE NOT (restricted AND drop_restricted) AND (NOT has_stock OR qty IS NULL OR qty >= min_stock)
    GROUP BY setting, offer_id, barcode, if(has_stock, NULL, row_pos)
),
described AS (
    SELECT *, first_value(description) OVER (PARTITION BY setting, offer_id, barcode ORDER BY first_pos) AS fallback
    FROM merged
)
SELECT setting, offer_id, first_pos AS row_pos, p.barcode, r.asin, coalesce(r.sku, fallback) AS description, size_ml,
    qnty, coalesce(price::VARCHAR, 'no price') AS price, fba_fee, bb, gender, product_type, weight_g,
    if(has_brand OR drop_restricted, p.brand, c.brand) AS brand,
    NULL::DECIMAL(18, 4) AS target, lot, NULL::DECIMAL(18, 4) AS cost, p.notes
FROM described p
JOIN settings USING (setting, offer_id)
JOIN barcode_listings r USING (barcode)
JOIN market_rows USING (asin)
LEFT JOIN load_catalog c USING (catalog_row)
WHERE (use_lookup OR origin = 'catalog') AND rank_current < max_rank AND rank_avg30 < max_rank
    AND bb IS NOT NULL AND fba_fee IS NOT NULL
