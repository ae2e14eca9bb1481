"""Writers for worklists, per-offer reports and spreadsheets."""
