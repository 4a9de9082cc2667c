WITH batch AS (
    WITH bank_complaints AS (SELECT * FROM api_bank_records)
    SELECT * FROM silver_bank_complaints
),
contenders AS (
    SELECT *, false AS incoming FROM silver_bank_complaints
    UNION ALL
    SELECT *, true FROM batch
)
SELECT
    * EXCLUDE (incoming),
    CASE WHEN NOT incoming THEN 'mantido' WHEN count(*) OVER same_key = 1 THEN 'inserido' ELSE 'atualizado' END AS acao
FROM contenders
WINDOW same_key AS (PARTITION BY ano, trimestre, instituicao_financeira)
QUALIFY row_number() OVER (same_key ORDER BY data_carga DESC, incoming) = 1
