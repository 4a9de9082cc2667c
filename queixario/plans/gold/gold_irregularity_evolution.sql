SELECT
    instituicao_financeira,
    ano,
    trimestre,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
    try_cast(sum(qtd_total) AS BIGINT) AS total_reclamacoes,
    count(DISTINCT irregularidade) AS qtd_tipos_irregularidade
FROM silver_bank_irregularities
GROUP BY ALL
