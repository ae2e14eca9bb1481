-- uses: shortlist_backtest, report_as_of_receipt, market_snapshots
SELECT max_rank::INTEGER AS max_rank,
    count(*) AS shortlist_rows,
    count(*) FILTER (followup_count > 0) AS followed_rows,
    count(*) FILTER (followup_count > 0 AND selling_count = followup_count) AS steady_rows,
    count(*) FILTER (price_outcome = 'held') AS held_rows,
    count(*) FILTER (price_outcome = 'fell') AS fell_rows,
    count(*) FILTER (low_price < b.bb) AS undercut_rows
FROM shortlist_backtest b
JOIN report_as_of_receipt USING (offer_id, barcode, asin)
JOIN market_snapshots USING (snapshot_id)
JOIN generate_series(25000, 250000, 25000) limits(max_rank) ON rank_current < max_rank AND rank_avg30 < max_rank
WHERE period_complete
GROUP BY max_rank
