SELECT offer_id, coalesce(report_name || ' 01.07.2026', 'FINAL') AS dated_name FROM offer_files
