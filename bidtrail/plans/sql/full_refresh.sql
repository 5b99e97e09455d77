SELECT * FROM source_funnel
