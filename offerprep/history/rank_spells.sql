-- uses: market_snapshots
WITH marked AS (
    SELECT *, sells_well IS DISTINCT FROM lag(sells_well)
        OVER (PARTITION BY asin ORDER BY exported_at, snapshot_id) AS turns
    FROM market_snapshots
),
numbered AS (
    SELECT *, (sum(turns::INT) OVER (PARTITION BY asin ORDER BY exported_at, snapshot_id))::INT AS spell_no FROM marked
)
SELECT asin, spell_no, sells_well, min(exported_at) AS started_at,
    lead(min(exported_at)) OVER (PARTITION BY asin ORDER BY spell_no) AS ended_at, count(*) AS snapshot_count
FROM numbered GROUP BY asin, spell_no, sells_well
