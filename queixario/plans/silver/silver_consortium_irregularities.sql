WITH typed AS (
    SELECT
        try_cast(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INT) AS ano,
        try_cast(regexp_extract(semestre, '[0-9]+') AS INT) AS semestre,
        nullif(trim(cnpj_ac, ' '), '') AS cnpj_ac,
        trim(administradora_de_consorcio, ' ') AS administradora,
        trim(irregularidade, ' ') AS irregularidade,
        quantidade_de_reclamacoes_reguladas_procedentes AS qtd_procedentes,
        quantidade_de_reclamacoes_reguladas_outras AS qtd_outras,
        quantidade_de_reclamacoes_nao_reguladas AS qtd_nao_reguladas,
        quantidade_total_de_reclamacoes AS qtd_total,
        trim(arquivo_origem, ' ') AS arquivo_origem,
        data_carga,
        row_id
    FROM (
        SELECT
            COLUMNS(lambda name: name NOT LIKE 'quantidade%'),
            try_cast(regexp_extract(COLUMNS('^quantidade'), '^ *[+-]?[0-9]+ *$') AS BIGINT)
        FROM consortium_irregularities
    )
)
SELECT * EXCLUDE (row_id)
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY ano, semestre, administradora, irregularidade ORDER BY data_carga DESC, row_id
) = 1
