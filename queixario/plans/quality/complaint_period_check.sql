WITH fetched AS (SELECT ano_extracao, periodo_extracao, count(*) AS registros_brutos FROM bank_complaints GROUP BY ALL),
kept AS (
    SELECT
        ano_extracao,
        periodo_extracao,
        count(*) AS clean_rows,
        count(DISTINCT ano || ' ' || trimestre || ' ' || instituicao_financeira) AS complete_keys
    FROM silver_bank_complaints
    GROUP BY ALL
)
SELECT
    fetched.*,
    coalesce(clean_rows, 0) AS registros,
    coalesce(complete_keys, 0) AS chaves_unicas,
    chaves_unicas = registros AS chaves_ok
FROM fetched
LEFT JOIN kept USING (ano_extracao, periodo_extracao)
