SELECT
    * EXCLUDE (qtd_procedentes_extrapoladas, arquivo_origem, data_carga),
    row_number() OVER (
        PARTITION BY ano, trimestre, instituicao_financeira
        ORDER BY qtd_procedentes DESC NULLS LAST, irregularidade NULLS LAST
    )::INT AS ranking_dentro_instituicao,
    row_number() OVER (
        PARTITION BY ano, trimestre, irregularidade
        ORDER BY qtd_procedentes DESC NULLS LAST, instituicao_financeira NULLS LAST
    )::INT AS ranking_dentro_irregularidade,
    data_carga
FROM silver_bank_irregularities
