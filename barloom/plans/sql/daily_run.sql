WITH merged_prices AS {{ingest_prices}}, merged_macro AS {{ingest_macro}}
SELECT * FROM (
    WITH raw_prices AS (FROM merged_prices), raw_macro AS (FROM merged_macro)
    FROM {{fct_macro_overlay}}
)
