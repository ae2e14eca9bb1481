-- uses: barcode_worklist
SELECT barcode FROM barcode_worklist
