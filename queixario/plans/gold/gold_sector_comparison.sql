WITH firms (fonte, ano, periodicidade, name, volume, indice, clients) AS (
    SELECT
        'Bancos e Financeiras', ano, 'Trimestral',
        instituicao_financeira, qtd_reclamacoes, indice, qtd_total_clientes_ccs_scr
    FROM gold_complaint_ranking
    UNION ALL
    SELECT 'Consórcios', ano, 'Semestral', administradora, qtd_total_reclamacoes, indice, qtd_clientes_consorciados
    FROM silver_consortium_complaints
)
SELECT
    fonte,
    ano,
    periodicidade,
    count(DISTINCT name) AS qtd_instituicoes,
    try_cast(sum(volume) AS BIGINT) AS total_reclamacoes,
    round(((sum(indice) * 1000000)::HUGEINT // nullif(count(indice), 0))::DECIMAL(30, 0) * 0.000001, 2)
        ::DECIMAL(11, 2) AS indice_medio,
    try_cast(sum(clients) AS BIGINT) AS total_clientes,
    CASE WHEN total_clientes > 0 THEN
        round((total_reclamacoes::HUGEINT * 1000000000 // total_clientes)::DECIMAL(33, 0) * 0.001, 2)
    END::DECIMAL(31, 2) AS taxa_por_milhao
FROM firms
GROUP BY fonte, ano, periodicidade
