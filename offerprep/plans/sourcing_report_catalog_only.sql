-- uses: reports_by_setting
SELECT * EXCLUDE (setting) FROM reports_by_setting WHERE setting = 'catalog_only'
