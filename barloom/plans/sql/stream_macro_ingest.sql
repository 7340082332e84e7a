SELECT * FROM {{ingest_macro}}
