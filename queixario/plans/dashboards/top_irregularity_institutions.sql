WITH latest AS (
    SELECT *
    FROM silver_bank_irregularities
    WHERE ano IS NOT NULL AND trimestre BETWEEN 1 AND 4
    QUALIFY rank() OVER (ORDER BY ano DESC, trimestre DESC) = 1
),
totals AS (
    SELECT
        ano,
        trimestre,
        instituicao_financeira,
        try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
        count(DISTINCT irregularidade) AS qtd_tipos_irregularidade,
        first(irregularidade ORDER BY qtd_procedentes DESC NULLS LAST, irregularidade NULLS LAST)
            AS principal_irregularidade
    FROM latest
    WHERE instituicao_financeira <> ''
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total_procedentes DESC NULLS LAST, instituicao_financeira)::INT AS posicao, *
FROM totals
QUALIFY posicao <= 15
