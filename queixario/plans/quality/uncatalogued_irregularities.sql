WITH listed AS (SELECT * FROM silver_irregularity_catalog)
SELECT
    ano,
    trimestre,
    irregularidade,
    count(*) AS linhas,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
    irregularidade IN (SELECT irregularidade FROM listed) AS em_outro_periodo
FROM silver_bank_irregularities
ANTI JOIN (SELECT ano, periodo AS trimestre, irregularidade FROM listed WHERE tipo_periodo = 'T')
    USING (ano, trimestre, irregularidade)
WHERE ano IS NOT NULL AND trimestre IS NOT NULL AND irregularidade <> ''
GROUP BY ano, trimestre, irregularidade
