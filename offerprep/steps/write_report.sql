-- uses: sourcing_report
SELECT * EXCLUDE (row_pos) RENAME (
        barcode AS "Barcode", asin AS "ASIN", description AS "Description", qnty AS "Qnty", price AS "Price",
        fba_fee AS "FBA Fee", bb AS "BB", target AS "Target", cost AS "Cost"
    ),
    'Shortlist 01.07.2026' AS dated_name
FROM sourcing_report
