SELECT
    ano,
    count(DISTINCT administradora) AS qtd_administradoras,
    try_cast(sum(qtd_total_reclamacoes) AS BIGINT) AS total_reclamacoes,
    round(((sum(indice) * 1000000)::HUGEINT // nullif(count(indice), 0))::DECIMAL(30, 0) * 0.000001, 2)
        ::DECIMAL(11, 2) AS indice_medio,
    try_cast(sum(qtd_clientes_consorciados) AS BIGINT) AS total_clientes,
    try_cast(sum(qtd_reclamacoes_procedentes) AS BIGINT) AS total_procedentes,
    try_cast(sum(qtd_reclamacoes_nao_reguladas) AS BIGINT) AS total_nao_reguladas
FROM silver_consortium_complaints
GROUP BY ALL
