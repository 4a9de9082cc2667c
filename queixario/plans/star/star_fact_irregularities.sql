-- All columns but the surrogate keys.
SELECT
    ano,
    trimestre,
    instituicao_financeira AS nome_instituicao,
    irregularidade AS descricao_irregularidade,
    qtd_procedentes AS qtd_ocorrencias
FROM silver_bank_irregularities
