-- uses: judged_lines
WITH carried AS (SELECT DISTINCT supplier_id, barcode FROM judged_lines WHERE barcode IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY supplier_id) AS size FROM carried)
SELECT a.supplier_id AS supplier_a, b.supplier_id AS supplier_b, count(*) AS shared_barcodes,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.barcode = b.barcode AND a.supplier_id < b.supplier_id
GROUP BY a.supplier_id, b.supplier_id, a.size, b.size HAVING similarity >= 0.5
