WITH loads AS (
    SELECT *, coalesce(qtd_total_reclamacoes, qtd_total_reclamacoes_respondidas) AS qtd_reclamacoes
    FROM typed_bank_complaints
    QUALIFY row_number() OVER (PARTITION BY ano, trimestre, instituicao_financeira, data_carga ORDER BY row_id) = 1
),
openings AS (
    SELECT *, count(*) OVER (in_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS loads_left
    FROM loads
    WINDOW in_time AS (PARTITION BY ano, trimestre, instituicao_financeira ORDER BY data_carga)
    QUALIFY row_number() OVER in_time = 1
        OR qtd_reclamacoes IS DISTINCT FROM lag(qtd_reclamacoes) OVER in_time
        OR indice IS DISTINCT FROM lag(indice) OVER in_time
)
SELECT
    ano,
    trimestre,
    instituicao_financeira,
    (row_number() OVER in_time)::INT AS versao,
    qtd_reclamacoes,
    indice,
    data_carga AS valido_de,
    lead(data_carga) OVER in_time AS valido_ate,
    loads_left - lead(loads_left, 1, 0) OVER in_time AS cargas
FROM openings
WINDOW in_time AS (PARTITION BY ano, trimestre, instituicao_financeira ORDER BY data_carga)
