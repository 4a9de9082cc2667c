WITH quarterly AS (SELECT * FROM silver_ombudsman WHERE tipo_periodo = 'T')
SELECT
    complaint.ano,
    complaint.trimestre,
    complaint.categoria,
    complaint.tipo,
    complaint.cnpj_if,
    complaint.instituicao_financeira,
    qtd_reclamacoes,
    indice,
    taxa_reclamacoes_por_milhao,
    ranking_periodo AS ranking_reclamacoes,
    nota_final AS nota_ouvidoria,
    COLUMNS('^nota_(prazo|qualidade)$') AS '\0_ouvidoria',
    tempo_medio_respostas,
    COLUMNS('^num_'),
    qtd_reclamacoes_encerradas AS qtd_reclamacoes_encerradas_ouvidoria,
    adesao_consumidor_gov,
    (nota_ouvidoria IS NOT NULL)::INT AS tem_dado_ouvidoria,
    (
        SELECT arg_max(label, coalesce(volume_above, 0))
        -- The risk classes with their thresholds.
        FROM (VALUES ('CRÍTICO', 1000, 2), ('ALTO', 500, 3), ('MÉDIO', 100, 3.5), ('BAIXO', NULL, NULL))
            AS classes (label, volume_above, grade_below)
        WHERE qtd_reclamacoes IS NOT NULL AND nota_final IS NOT NULL
            AND (qtd_reclamacoes > volume_above AND nota_final < grade_below) IS NOT FALSE
    ) AS classificacao_risco,
    complaint.data_carga
FROM gold_complaint_ranking AS complaint
LEFT JOIN quarterly AS report
    ON report.instituicao_financeira = replace(complaint.instituicao_financeira, ' (conglomerado)', '')
    AND report.ano = complaint.ano
    AND report.periodo = complaint.trimestre
