SELECT
    ano,
    categoria,
    count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
    count(DISTINCT irregularidade) AS qtd_tipos_irregularidade,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
    try_cast(sum(qtd_total) AS BIGINT) AS total_reclamacoes
FROM silver_bank_irregularities
GROUP BY ALL
