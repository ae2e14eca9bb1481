-- uses: prepare_offers, resolve_listings, load_catalog
WITH stated AS (
    SELECT offer_id, row_pos, barcode,
        replace(regexp_extract(description, '([0-9.,]+)[' || $WHITE_SPACE || ']*([mM][lL]|מ"ל)', 1), ',', '.') AS digits
    FROM prepare_offers
)
SELECT offer_id, row_pos, r.asin, s.barcode, TRY_CAST(digits AS DECIMAL(18, 4)) AS offered_ml, size_ml
FROM stated s JOIN resolve_listings r USING (offer_id, barcode) JOIN load_catalog USING (catalog_row)
WHERE regexp_full_match(digits, '[0-9]+\.?[0-9]*|\.[0-9]+') AND offered_ml <> size_ml
