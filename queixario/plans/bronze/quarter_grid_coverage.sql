WITH grid AS (SELECT (2017 + step // 4)::INT AS ano, (step % 4 + 1)::INT AS trimestre FROM range(40) AS steps (step)),
asked AS (
    SELECT ano, periodo AS trimestre, count(*) AS responses FROM api_responses WHERE endpoint = 'bank_csv' GROUP BY ALL
),
delivered AS (
    SELECT ano_extracao AS ano, periodo_extracao AS trimestre, count(*) AS records FROM api_bank_records GROUP BY ALL
)
SELECT
    ano, trimestre, coalesce(responses, 0) AS respostas, coalesce(records, 0) AS registros, registros > 0 AS tem_dados
FROM grid
LEFT JOIN asked USING (ano, trimestre)
LEFT JOIN delivered USING (ano, trimestre)
