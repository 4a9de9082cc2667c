SELECT
    row_number() OVER (ORDER BY qtd_reclamacoes DESC, ano, trimestre, instituicao_financeira)::INT AS posicao,
    ano, trimestre, instituicao_financeira, qtd_reclamacoes, COLUMNS('^nota_'), taxa_reclamacoes_por_milhao
FROM gold_complaint_risk
WHERE classificacao_risco = 'CRÍTICO'
QUALIFY posicao <= 10
