WITH mentions AS (
    SELECT
        response_id,
        fetched_at,
        try_cast(regexp_extract(year_entry -> 'ano', '^-?[0-9]+$') AS INT) AS ano,
        frequency ->> 'periodicidade' AS periodicidade,
        try_cast(regexp_extract(period -> 'periodo', '^-?[0-9]+$') AS INT) AS periodo
    FROM api_json_bodies,
        unnest(json_extract(document, '$.anos[*]')) AS years (year_entry),
        unnest(json_extract(year_entry, '$.periodicidades[*]')) AS frequencies (frequency),
        unnest(json_extract(frequency, '$.periodos[*]')) AS periods (period)
    WHERE endpoint = 'period_catalog' AND 'Consorcios' IN json_extract_string(period, '$.tipos[*].tipo')
)
SELECT ano, periodicidade, periodo, count(DISTINCT response_id) AS respostas, min(fetched_at) AS visto_em
FROM mentions
WHERE ano IS NOT NULL AND periodicidade IS NOT NULL AND periodo IS NOT NULL
GROUP BY ALL
