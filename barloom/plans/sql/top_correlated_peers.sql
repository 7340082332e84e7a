-- The definition by exhaustion; it only suits small test tables.
WITH vectors AS {{return_vectors}}, scored AS (
    SELECT a.ticker, b.ticker AS peer,
           round(list_cosine_similarity(a.vector, b.vector), 4) + 0.0 AS correlation
    FROM vectors a
    JOIN vectors b ON a.ticker <> b.ticker
)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer))::INT AS rank_no,
       peer, correlation
FROM scored
QUALIFY rank_no <= 5
