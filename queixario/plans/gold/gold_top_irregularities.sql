SELECT
    ano,
    trimestre,
    irregularidade,
    count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
    try_cast(sum(qtd_total) AS BIGINT) AS total_reclamacoes,
    row_number() OVER (
        PARTITION BY ano, trimestre
        ORDER BY total_procedentes DESC NULLS LAST, irregularidade NULLS LAST
    )::INT AS rank_periodo
FROM silver_bank_irregularities
GROUP BY ano, trimestre, irregularidade
QUALIFY rank_periodo <= 10
