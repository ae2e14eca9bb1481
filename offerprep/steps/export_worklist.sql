-- uses: barcode_worklist
SELECT barcode::VARCHAR AS line FROM barcode_worklist
