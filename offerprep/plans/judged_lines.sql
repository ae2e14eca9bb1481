-- The lines of known offers, parsed and flagged, with whether a standard run keeps them.
-- uses: parse_offer_lines, flag_restricted_brands
SELECT p.*, l.description, f.brand, f.brand_key, f.restricted, l.lot, l.notes, o.has_stock, o.supplier_id,
    o.has_stock AND coalesce(p.qty < 20, false) AS low_stock,
    p.barcode IS NOT NULL AND NOT f.restricted AND NOT low_stock AS kept
FROM parse_offer_lines p
JOIN flag_restricted_brands f USING (offer_id, row_pos)
JOIN offer_lines l USING (offer_id, row_pos)
JOIN offer_files o USING (offer_id)
