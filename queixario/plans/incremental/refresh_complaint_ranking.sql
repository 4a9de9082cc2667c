WITH contenders AS (
    SELECT ano, trimestre, instituicao_financeira, qtd_reclamacoes, ranking_periodo AS ranking_anterior
    FROM gold_complaint_ranking
    UNION ALL
    SELECT
        ano, trimestre, instituicao_financeira, coalesce(qtd_total_reclamacoes, qtd_total_reclamacoes_respondidas), NULL
    FROM clean_dropped_bank_complaints
),
kept AS (
    SELECT DISTINCT ON (ano, trimestre, instituicao_financeira) * FROM contenders ORDER BY ranking_anterior NULLS LAST
)
SELECT
    * EXCLUDE (ranking_anterior),
    row_number() OVER (
        PARTITION BY ano, trimestre
        ORDER BY qtd_reclamacoes DESC NULLS LAST, instituicao_financeira NULLS LAST
    )::INT AS ranking_periodo,
    ranking_anterior,
    bool_or(ranking_anterior IS NULL) OVER (PARTITION BY ano, trimestre) AS refeito
FROM kept
