WITH site AS (
    WITH bank_complaints AS MATERIALIZED (SELECT * FROM dropped_bank_complaints)
    SELECT typed.*, path
    FROM typed_bank_complaints AS typed
    JOIN (SELECT row_id, path FROM bank_complaints) USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY ano, trimestre, instituicao_financeira ORDER BY data_carga DESC, row_id) = 1
)
SELECT
    ano,
    trimestre,
    instituicao_financeira,
    coalesce(site.qtd_total_reclamacoes, site.qtd_total_reclamacoes_respondidas) AS volume_site,
    api.qtd_reclamacoes AS volume_api,
    site.indice AS indice_site,
    api.indice AS indice_api,
    path
FROM site
JOIN gold_complaint_ranking AS api USING (ano, trimestre, instituicao_financeira)
WHERE instituicao_financeira <> ''
    AND (volume_site IS DISTINCT FROM volume_api OR indice_site IS DISTINCT FROM indice_api)
