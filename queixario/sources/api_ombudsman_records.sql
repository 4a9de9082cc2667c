WITH reports AS (
    SELECT response_id, fetched_at, json_extract(document, '$.value[*]') AS items
    FROM api_json_bodies AS response
    SEMI JOIN ombudsman_period_discovery AS offer
        ON offer.ano = response.ano AND offer.periodo = response.periodo AND tipo_periodo = periodicidade
    WHERE endpoint = 'ombudsman_report'
)
SELECT
    try_cast(regexp_extract(item -> 'Ano', '^-?[0-9]+$') AS BIGINT) AS ano,
    try_cast(regexp_extract(item -> 'Periodo', '^-?[0-9]+$') AS BIGINT) AS periodo,
    item ->> 'TipoPeriodo' AS tipo_periodo,
    item ->> 'Categoria' AS categoria,
    item ->> 'Tipo' AS tipo,
    item ->> 'CnpjIf' AS cnpj_if,
    item ->> 'InstituicaoFinanceira' AS instituicao_financeira,
    try_cast(regexp_extract(item -> 'NumeroRespostasFornecidas', '^-?[0-9]+$') AS BIGINT)
        AS num_respostas_fornecidas,
    try_cast(regexp_extract(item -> 'NumeroRespostasAtrasadas', '^-?[0-9]+$') AS BIGINT)
        AS num_respostas_atrasadas,
    item ->> 'TempoMedioRespostas' AS tempo_medio_respostas,
    try_cast(regexp_extract(item -> 'QuantidadeReclamacoesProcQualid', '^-?[0-9]+$') AS BIGINT)
        AS qtd_reclamacoes_proc_qualid,
    try_cast(regexp_extract(item -> 'QuantidadeReclamacoesEncerradas', '^-?[0-9]+$') AS BIGINT)
        AS qtd_reclamacoes_encerradas,
    try_cast(regexp_extract(item -> 'QuantidadeReclamacoesProcOuvidoria', '^-?[0-9]+$') AS BIGINT)
        AS qtd_reclamacoes_proc_ouvidoria,
    item ->> 'AdesaoConsumidorGov' AS adesao_consumidor_gov,
    item ->> 'NotaPrazo' AS nota_prazo,
    item ->> 'NotaQualidade' AS nota_qualidade,
    item ->> 'NotaFinal' AS nota_final,
    fetched_at AS data_carga,
    response_id,
    row_number() OVER (ORDER BY response_id, place) AS row_id
FROM (SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM reports)
WHERE json_type(item) = 'OBJECT'
