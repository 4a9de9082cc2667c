WITH summed AS (
    SELECT ano, trimestre, instituicao_financeira, try_cast(sum(qtd_procedentes) AS BIGINT) AS soma_irregularidades
    FROM silver_bank_irregularities
    WHERE ano IS NOT NULL AND trimestre IS NOT NULL AND instituicao_financeira <> ''
    GROUP BY ALL
)
SELECT
    summed.*,
    coalesce(qtd_reclamacoes_procedentes, qtd_reclamacoes_reguladas_procedentes) AS total_publicado,
    try_cast(soma_irregularidades::HUGEINT - total_publicado AS BIGINT) AS diferenca,
    CASE WHEN diferenca IS NULL THEN 'sem_dado' WHEN diferenca = 0 THEN 'igual' ELSE 'diferente' END AS situacao
FROM summed
LEFT JOIN silver_bank_complaints USING (ano, trimestre, instituicao_financeira)
