WITH one_layout AS (
    SELECT
        *,
        coalesce(
            nullif(trim(quantidade_de_reclamacoes_procedentes, ' '), ''),
            quantidade_de_reclamacoes_reguladas_procedentes
        ) AS quantidade_procedente
    FROM bank_irregularities
),
typed AS (
    SELECT
        try_cast(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INT) AS ano,
        try_cast(regexp_extract(trimestre, '[0-9]+') AS INT) AS trimestre,
        CASE WHEN categoria LIKE 'Top%' THEN 'Top' ELSE 'Demais' END AS categoria,
        trim(tipo, ' ') AS tipo,
        nullif(trim(cnpj_if, ' '), '') AS cnpj_if,
        trim(instituicao_financeira, ' ') AS instituicao_financeira,
        trim(irregularidade, ' ') AS irregularidade,
        quantidade_procedente AS qtd_procedentes,
        quantidade_de_reclamacoes_reguladas_outras AS qtd_outras,
        quantidade_de_reclamacoes_nao_reguladas AS qtd_nao_reguladas,
        quantidade_total_de_reclamacoes AS qtd_total,
        quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas AS qtd_procedentes_extrapoladas,
        trim(arquivo_origem, ' ') AS arquivo_origem,
        data_carga,
        row_id
    FROM (
        SELECT
            COLUMNS(lambda name: name NOT LIKE 'quantidade%'),
            try_cast(regexp_extract(COLUMNS('^quantidade'), '^ *[+-]?[0-9]+ *$') AS BIGINT)
        FROM one_layout
    )
)
SELECT * EXCLUDE (row_id)
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY ano, trimestre, instituicao_financeira, irregularidade ORDER BY data_carga DESC, row_id
) = 1
