WITH typed AS (
    SELECT
        try_cast(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INT) AS ano,
        try_cast(regexp_extract(trimestre, '[0-9]+') AS INT) AS trimestre,
        CASE WHEN categoria LIKE 'Top%' THEN 'Top' ELSE 'Demais' END AS categoria,
        trim(tipo, ' ') AS tipo,
        nullif(trim(cnpj_if, ' '), '') AS cnpj_if,
        trim(conglomerado, ' ') AS conglomerado,
        trim(instituicao_financeira, ' ') AS instituicao_financeira,
        try_cast(
            replace(regexp_extract(replace(trim(indice, ' '), '.', ''), '^[+-]?([0-9]+,?[0-9]*|,[0-9]+)$'), ',', '.')
            AS DECIMAL(10, 2)
        ) AS indice,
        quantidade_total_de_reclamacoes_respondidas AS qtd_total_respondidas,
        quantidade_de_reclamacoes_procedentes AS qtd_procedentes,
        quantidade_de_reclamacoes_procedentes_extrapoladas AS qtd_procedentes_extrapoladas,
        quantidade_total_de_reclamacoes_analisadas AS qtd_analisadas,
        trim(arquivo_origem, ' ') AS arquivo_origem,
        data_carga,
        row_id
    FROM (
        SELECT
            COLUMNS(lambda name: name NOT LIKE 'quantidade%'),
            try_cast(regexp_extract(COLUMNS('^quantidade'), '^ *[+-]?[0-9]+ *$') AS BIGINT)
        FROM conglomerate_complaints
    )
)
SELECT * EXCLUDE (row_id)
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY ano, trimestre, cnpj_if, instituicao_financeira ORDER BY data_carga DESC, row_id
) = 1
