SELECT
    ano, trimestre, ranking_periodo,
    categoria, instituicao_financeira, qtd_reclamacoes, taxa_reclamacoes_por_milhao, indice
FROM gold_complaint_ranking
WHERE ano IS NOT NULL AND trimestre BETWEEN 1 AND 4 AND ranking_periodo <= 10
QUALIFY rank() OVER (ORDER BY ano DESC, trimestre DESC) = 1
