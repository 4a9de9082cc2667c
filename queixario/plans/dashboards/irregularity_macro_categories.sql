SELECT
    ano,
    trimestre,
    CASE
        WHEN lower(irregularidade) LIKE '%cartão%' THEN 'Cartões'
        WHEN lower(irregularidade) LIKE '%empréstimo%' THEN 'Empréstimos'
        WHEN lower(irregularidade) LIKE '%tarifa%' THEN 'Tarifas'
        WHEN lower(irregularidade) LIKE '%pagamento%' THEN 'Pagamentos'
        WHEN lower(irregularidade) LIKE '%investimento%' THEN 'Investimentos'
        WHEN lower(irregularidade) LIKE '%atendimento%' THEN 'Atendimento'
        WHEN lower(irregularidade) LIKE '%conta%' THEN 'Contas'
        ELSE 'Outros'
    END AS macro_categoria,
    count(DISTINCT irregularidade) AS qtd_tipos_irregularidade,
    count(DISTINCT instituicao_financeira) AS qtd_instituicoes,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes
FROM silver_bank_irregularities
GROUP BY ALL
