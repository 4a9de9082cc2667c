SELECT
    ano,
    categoria,
    count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
    try_cast(sum(qtd_reclamacoes) AS BIGINT) AS total_reclamacoes,
    round(((sum(indice) * 1000000)::HUGEINT // nullif(count(indice), 0))::DECIMAL(30, 0) * 0.000001, 2)
        ::DECIMAL(11, 2) AS indice_medio,
    try_cast(sum(qtd_total_clientes_ccs_scr) AS BIGINT) AS total_clientes
FROM gold_complaint_ranking
GROUP BY ALL
