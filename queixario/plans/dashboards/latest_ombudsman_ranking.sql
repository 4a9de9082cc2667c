SELECT
    ano, periodo, ranking_nota, ranking.instituicao_financeira,
    nota_final, nota_prazo, nota_qualidade, periodos_avaliados, nota_media_historica
FROM gold_ombudsman_ranking AS ranking
JOIN ombudsman_grade_records AS record
    ON record.instituicao_financeira IS NOT DISTINCT FROM ranking.instituicao_financeira
WHERE tipo_periodo = 'T' AND ano IS NOT NULL AND periodo BETWEEN 1 AND 4
QUALIFY rank() OVER (ORDER BY ano DESC, periodo DESC) = 1
