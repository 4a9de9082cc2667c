WITH typed AS (
    SELECT
        try_cast(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INT) AS ano,
        try_cast(regexp_extract(trimestre, '[0-9]+') AS INT) AS quarter,
        coalesce(quarter, try_cast(regexp_extract(semestre, '[0-9]+') AS INT)) AS periodo,
        CASE WHEN quarter IS NULL THEN 'S' ELSE 'T' END AS tipo_periodo,
        trim(tipo, ' ') AS tipo,
        trim(irregularidade, ' ') AS irregularidade,
        trim(aplicacao, ' ') AS aplicacao,
        data_carga,
        row_id
    FROM irregularity_catalog
    WHERE trim(irregularidade, ' ') <> ''
)
SELECT * EXCLUDE (quarter, data_carga, row_id)
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY ano, periodo, tipo_periodo, tipo, irregularidade ORDER BY data_carga DESC, row_id
) = 1
