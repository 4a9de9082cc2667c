WITH totals AS (
    SELECT
        instituicao_financeira,
        try_cast(sum(qtd_reclamacoes) AS BIGINT) AS total_reclamacoes,
        count(qtd_reclamacoes) AS periodos
    FROM gold_complaint_ranking
    WHERE instituicao_financeira <> ''
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_reclamacoes DESC NULLS LAST, instituicao_financeira)::INT AS posicao, *
FROM totals
QUALIFY posicao <= 15
