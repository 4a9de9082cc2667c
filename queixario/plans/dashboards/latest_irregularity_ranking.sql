WITH latest AS (
    SELECT *
    FROM silver_bank_irregularities
    WHERE ano IS NOT NULL AND trimestre BETWEEN 1 AND 4
    QUALIFY rank() OVER (ORDER BY ano DESC, trimestre DESC) = 1
)
SELECT
    ano,
    trimestre,
    row_number() OVER (ORDER BY try_cast(sum(qtd_procedentes) AS BIGINT) DESC NULLS LAST, irregularidade NULLS LAST)::INT
        AS rank_periodo,
    irregularidade,
    count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
    try_cast(sum(qtd_total) AS BIGINT) AS total_reclamacoes
FROM latest
GROUP BY ano, trimestre, irregularidade
