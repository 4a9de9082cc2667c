WITH clean_tables (number, tabela) AS (
    VALUES
        (1, 'silver_bank_complaints'),
        (2, 'silver_ombudsman'),
        (3, 'silver_consortium_complaints'),
        (4, 'silver_bank_irregularities'),
        (5, 'silver_consortium_irregularities'),
        (6, 'silver_irregularity_catalog'),
        (7, 'silver_conglomerate_complaints')
),
clean_rows (number, ano, period, firm, wording, upheld) AS (
    SELECT 1, ano, trimestre::VARCHAR, instituicao_financeira, NULL,
        coalesce(qtd_reclamacoes_procedentes, qtd_reclamacoes_reguladas_procedentes)
    FROM silver_bank_complaints
    UNION ALL
    SELECT 2, ano, periodo || ' ' || tipo_periodo, instituicao_financeira, NULL, qtd_reclamacoes_proc_ouvidoria
    FROM silver_ombudsman
    UNION ALL
    SELECT 3, ano, semestre::VARCHAR, administradora, NULL, qtd_reclamacoes_procedentes
    FROM silver_consortium_complaints
    UNION ALL
    SELECT 4, ano, trimestre::VARCHAR, instituicao_financeira, irregularidade, qtd_procedentes
    FROM silver_bank_irregularities
    UNION ALL
    SELECT 5, ano, semestre::VARCHAR, administradora, irregularidade, qtd_procedentes
    FROM silver_consortium_irregularities
    UNION ALL
    SELECT 6, ano, periodo || ' ' || tipo_periodo, NULL, irregularidade, NULL
    FROM silver_irregularity_catalog
    UNION ALL
    SELECT 7, ano, trimestre::VARCHAR, instituicao_financeira, NULL, qtd_procedentes
    FROM silver_conglomerate_complaints
)
SELECT
    tabela,
    count(clean_rows.number) AS registros,
    count(DISTINCT ano || ' ' || period) AS periodos,
    min(ano) AS primeiro_ano,
    max(ano) AS ultimo_ano,
    count(DISTINCT firm) AS qtd_instituicoes,
    count(DISTINCT wording) AS qtd_tipos_irregularidade,
    try_cast(sum(upheld) AS BIGINT) AS total_procedentes
FROM clean_tables
LEFT JOIN clean_rows USING (number)
GROUP BY ALL
