SELECT
    ano,
    categoria,
    count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
    round(((sum(nota_final) * 1000000)::HUGEINT // nullif(count(nota_final), 0))::DECIMAL(30, 0) * 0.000001, 2)
        ::DECIMAL(7, 2) AS nota_final_media,
    round(((sum(nota_prazo) * 1000000)::HUGEINT // nullif(count(nota_prazo), 0))::DECIMAL(30, 0) * 0.000001, 2)
        ::DECIMAL(7, 2) AS nota_prazo_media,
    round(((sum(nota_qualidade) * 1000000)::HUGEINT // nullif(count(nota_qualidade), 0))::DECIMAL(30, 0) * 0.000001, 2)
        ::DECIMAL(7, 2) AS nota_qualidade_media,
    round(((sum(days) * 1000000)::HUGEINT // nullif(count(days), 0))::DECIMAL(30, 0) * 0.000001, 2)
        ::DECIMAL(7, 2) AS tempo_medio_respostas,
    try_cast(sum(num_respostas_fornecidas) AS BIGINT) AS total_respostas,
    try_cast(sum(num_respostas_atrasadas) AS BIGINT) AS total_respostas_atrasadas,
    try_cast(sum(qtd_reclamacoes_encerradas) AS BIGINT) AS total_reclamacoes_encerradas,
    count(*) FILTER (adesao_consumidor_gov = 'SIM') AS qtd_adesao_consumidor_gov
FROM (SELECT * RENAME (tempo_medio_respostas AS days) FROM gold_ombudsman_ranking)
GROUP BY ALL
