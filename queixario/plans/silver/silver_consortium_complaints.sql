WITH typed AS (
    SELECT
        try_cast(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INT) AS ano,
        try_cast(regexp_extract(semestre, '^[0-9]') AS INT) AS semestre,
        nullif(trim(cnpj_ac, ' '), '') AS cnpj_ac,
        trim(administradora_de_consorcio, ' ') AS administradora,
        try_cast(
            replace(regexp_extract(replace(trim(indice, ' '), '.', ''), '^[+-]?([0-9]+,?[0-9]*|,[0-9]+)$'), ',', '.')
            AS DECIMAL(10, 2)
        ) AS indice,
        quantidade_de_reclamacoes_reguladas_procedentes AS qtd_reclamacoes_procedentes,
        quantidade_de_reclamacoes_reguladas_outras AS qtd_reclamacoes_outras,
        quantidade_de_reclamacoes_nao_reguladas AS qtd_reclamacoes_nao_reguladas,
        quantidade_total_de_reclamacoes AS qtd_total_reclamacoes,
        quantidade_de_clientes_consorciados AS qtd_clientes_consorciados,
        ano_extracao,
        periodo_extracao,
        data_carga,
        row_id
    FROM (
        SELECT
            COLUMNS(lambda name: name NOT LIKE 'quantidade%'),
            try_cast(regexp_extract(COLUMNS('^quantidade'), '^ *[+-]?[0-9]+ *$') AS BIGINT)
        FROM consortium_complaints
    )
)
SELECT * EXCLUDE (row_id)
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY ano, semestre, administradora ORDER BY data_carga DESC, row_id
) = 1
