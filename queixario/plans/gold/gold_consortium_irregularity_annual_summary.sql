SELECT
    ano,
    count(DISTINCT administradora) AS qtd_administradoras,
    count(DISTINCT irregularidade) AS qtd_tipos_irregularidade,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
    try_cast(sum(qtd_total) AS BIGINT) AS total_reclamacoes
FROM silver_consortium_irregularities
GROUP BY ALL
