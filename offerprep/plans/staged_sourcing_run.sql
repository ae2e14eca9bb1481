-- uses: prepare_offers, barcode_worklist, resolve_listings, sourcing_report
WITH counted AS (
    SELECT offer_id,
        (SELECT count(*) FROM prepare_offers WHERE offer_id = o.offer_id) AS prepared_rows,
        (SELECT count(DISTINCT barcode) FROM prepare_offers JOIN barcode_worklist USING (barcode)
            WHERE offer_id = o.offer_id) AS missing_barcodes,
        (SELECT count(*) FROM resolve_listings WHERE offer_id = o.offer_id) AS listing_count,
        (SELECT count(*) FROM resolve_listings WHERE offer_id = o.offer_id AND origin = 'lookup') AS recovered_count,
        (SELECT count(*) FROM sourcing_report WHERE offer_id = o.offer_id) AS report_rows
    FROM offer_files o
)
SELECT offer_id, prepared_rows, missing_barcodes, missing_barcodes = 0 AS lookup_skipped,
    listing_count, recovered_count, report_rows
FROM counted
