WITH points AS (
    SELECT instituicao_financeira, ano::HUGEINT * 4 + trimestre AS moment, qtd_reclamacoes::HUGEINT AS volume
    FROM gold_complaint_ranking
    WHERE ano IS NOT NULL AND trimestre BETWEEN 1 AND 4 AND volume IS NOT NULL AND instituicao_financeira <> ''
),
lines AS (
    SELECT
        instituicao_financeira,
        count(*) AS n,
        max(moment) AS last_moment,
        (n * sum(moment * volume) - sum(moment) * sum(volume)) / (n * sum(moment * moment) - sum(moment) * sum(moment))
            AS slope,
        (sum(volume) + slope * (n * (last_moment + 1) - sum(moment))) / n AS next_value
    FROM points
    GROUP BY instituicao_financeira
    HAVING n >= 4
)
SELECT
    instituicao_financeira,
    n AS trimestres,
    CASE WHEN abs(slope) < 1e-8 THEN 0 ELSE slope END AS inclinacao,
    try_cast(floor(last_moment / 4) AS INT) AS ano_previsto,
    ((last_moment % 4 + 4) % 4 + 1)::INT AS trimestre_previsto,
    CASE WHEN abs(next_value) < 1e-8 THEN 0 ELSE next_value END AS previsao
FROM lines
