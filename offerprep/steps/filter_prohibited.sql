-- uses: load_catalog
SELECT * FROM load_catalog WHERE prohibited IS NULL OR prohibited <> 1
