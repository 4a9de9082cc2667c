SELECT
    try_cast(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INT) AS ano,
    try_cast(regexp_extract(trimestre, '^[0-9]') AS INT) AS trimestre,
    trim(categoria, ' ') AS categoria,
    trim(tipo, ' ') AS tipo,
    nullif(trim(cnpj_if, ' '), '') AS cnpj_if,
    trim(instituicao_financeira, ' ') AS instituicao_financeira,
    try_cast(
        replace(regexp_extract(replace(trim(indice, ' '), '.', ''), '^[+-]?([0-9]+,?[0-9]*|,[0-9]+)$'), ',', '.')
        AS DECIMAL(10, 2)
    ) AS indice,
    quantidade_de_reclamacoes_reguladas_procedentes AS qtd_reclamacoes_reguladas_procedentes,
    quantidade_de_reclamacoes_reguladas_outras AS qtd_reclamacoes_reguladas_outras,
    quantidade_de_reclamacoes_nao_reguladas AS qtd_reclamacoes_nao_reguladas,
    quantidade_total_de_reclamacoes AS qtd_total_reclamacoes,
    quantidade_total_de_clientes_ccs_e_scr AS qtd_total_clientes_ccs_scr,
    quantidade_de_clientes_ccs AS qtd_clientes_ccs,
    quantidade_de_clientes_scr AS qtd_clientes_scr,
    quantidade_de_clientes_fgc AS qtd_clientes_fgc,
    quantidade_total_de_reclamacoes_respondidas AS qtd_total_reclamacoes_respondidas,
    quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas AS qtd_reclamacoes_reguladas_proc_extrapoladas,
    quantidade_de_reclamacoes_procedentes AS qtd_reclamacoes_procedentes,
    quantidade_de_reclamacoes_procedentes_extrapoladas AS qtd_reclamacoes_procedentes_extrapoladas,
    quantidade_total_de_reclamacoes_analisadas AS qtd_total_reclamacoes_analisadas,
    ano_extracao,
    periodo_extracao,
    trim(tipo_instituicao, ' ') AS tipo_instituicao,
    data_carga,
    row_id
FROM (
    SELECT
        COLUMNS(lambda name: name NOT LIKE 'quantidade%'),
        try_cast(regexp_extract(COLUMNS('^quantidade'), '^ *[+-]?[0-9]+ *$') AS BIGINT)
    FROM bank_complaints
)
