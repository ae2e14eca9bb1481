SELECT * EXCLUDE (old_cost, old_target, old_bb, old_fba_fee, old_stock, old_avg_sold) FROM catalog_listings
