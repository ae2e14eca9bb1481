-- uses: sourcing_report
SELECT offer_id, barcode::VARCHAR AS barcode, asin, description FROM sourcing_report
