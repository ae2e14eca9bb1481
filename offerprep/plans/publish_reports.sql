-- uses: sourcing_report, sourcing_report_catalog_only, report_name
WITH strict AS (SELECT offer_id FROM offer_files WHERE drop_restricted),
published AS (
    SELECT * FROM sourcing_report SEMI JOIN strict USING (offer_id)
    UNION ALL
    SELECT * FROM sourcing_report_catalog_only ANTI JOIN strict USING (offer_id)
)
SELECT offer_id, dated_name, count(asin) AS row_count, count(DISTINCT asin) AS asin_count,
    count(*) FILTER (price = 'no price') AS unpriced_rows
FROM report_name LEFT JOIN published USING (offer_id) GROUP BY offer_id, dated_name
