WITH dated AS (
    SELECT *, ano::BIGINT * 4 + trimestre AS moment
    FROM gold_complaint_ranking
    WHERE ano IS NOT NULL AND trimestre BETWEEN 1 AND 4 AND instituicao_financeira <> ''
)
SELECT
    later.ano,
    later.trimestre,
    later.instituicao_financeira,
    later.qtd_reclamacoes,
    later.ranking_periodo,
    earlier.qtd_reclamacoes AS qtd_anterior,
    earlier.ranking_periodo AS ranking_anterior,
    try_cast(later.qtd_reclamacoes::HUGEINT - qtd_anterior AS BIGINT) AS variacao,
    ranking_anterior - later.ranking_periodo AS posicoes_subidas
FROM dated AS later
LEFT JOIN dated AS earlier
    ON earlier.instituicao_financeira = later.instituicao_financeira AND earlier.moment = later.moment - 1
