WITH bank_complaints AS MATERIALIZED (SELECT * FROM api_bank_records),
ombudsman_reports AS MATERIALIZED (SELECT * FROM api_ombudsman_records),
consortium_complaints AS MATERIALIZED (SELECT * FROM api_consortium_records),
counts AS (
    SELECT * FROM api_bronze_load
    UNION ALL
    SELECT * FROM api_silver_build
    UNION ALL
    SELECT * FROM api_gold_build
    UNION ALL
    SELECT * FROM site_drop_load
    UNION ALL
    SELECT 'bronze_documentation', count(*) FROM bronze_documentation
)
SELECT replace(split_part(tabela, '_', 1), 'site', 'bronze') AS camada, * FROM counts
