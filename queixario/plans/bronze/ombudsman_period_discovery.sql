WITH mentions AS (
    SELECT
        response_id,
        fetched_at,
        try_cast(regexp_extract(item -> 'Ano', '^-?[0-9]+$') AS INT) AS ano,
        try_cast(regexp_extract(item -> 'Periodo', '^-?[0-9]+$') AS INT) AS periodo,
        item ->> 'TipoPeriodo' AS tipo_periodo
    FROM api_json_bodies, unnest(json_extract(document, '$.value[*]')) AS items (item)
    WHERE endpoint = 'ombudsman_periods'
)
SELECT
    ano,
    periodo,
    tipo_periodo,
    ano || tipo_periodo || periodo AS rotulo,
    count(DISTINCT response_id) AS respostas,
    min(fetched_at) AS visto_em
FROM mentions
WHERE rotulo IS NOT NULL
GROUP BY ALL
