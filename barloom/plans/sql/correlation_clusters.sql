WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there, correlation
    FROM {{current_correlations}}
), reached (ticker, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT ticker, there FROM reached JOIN links ON here = other AND correlation >= 0.5
)
SELECT ticker, min(other) AS cluster_ticker, count(*) AS cluster_size
FROM reached
GROUP BY ticker
