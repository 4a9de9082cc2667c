-- All columns but the surrogate keys.
SELECT
    risk.ano,
    risk.trimestre,
    risk.instituicao_financeira AS nome_instituicao,
    'Banco' AS tipo_instituicao,
    classificacao_risco,
    qtd_reclamacoes AS qtd_total_reclamacoes,
    qtd_total_clientes_ccs_scr AS qtd_clientes,
    risk.indice AS indice_reclamacoes,
    nota_ouvidoria
FROM gold_complaint_risk AS risk
JOIN silver_bank_complaints AS clean
    ON (risk.ano, risk.trimestre, risk.instituicao_financeira)
        IS NOT DISTINCT FROM (clean.ano, clean.trimestre, clean.instituicao_financeira)
UNION ALL
SELECT
    ano, semestre * 2, administradora, 'Consórcio', NULL,
    qtd_total_reclamacoes, qtd_clientes_consorciados, indice, NULL
FROM silver_consortium_complaints
