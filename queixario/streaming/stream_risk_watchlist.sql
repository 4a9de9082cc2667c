SELECT ano, trimestre, instituicao_financeira, qtd_reclamacoes, nota_ouvidoria, classificacao_risco, data_carga
FROM gold_complaint_risk
WHERE classificacao_risco IN ('CRÍTICO', 'ALTO')
