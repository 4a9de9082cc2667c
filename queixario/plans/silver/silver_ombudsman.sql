WITH typed AS (
    SELECT
        try_cast(COLUMNS(['ano', 'periodo']) AS INT),
        trim(tipo_periodo, ' ') AS tipo_periodo,
        trim(categoria, ' ') AS categoria,
        trim(tipo, ' ') AS tipo,
        nullif(trim(cnpj_if, ' '), '') AS cnpj_if,
        trim(instituicao_financeira, ' ') AS instituicao_financeira,
        try_cast(COLUMNS('^num_') AS INT),
        try_cast(
            replace(regexp_extract(COLUMNS('^tempo_'), '^ *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *$'), ',', '.')
            AS DECIMAL(10, 6)
        ),
        try_cast(COLUMNS('^qtd_') AS INT),
        trim(adesao_consumidor_gov, ' ') AS adesao_consumidor_gov,
        try_cast(
            replace(regexp_extract(COLUMNS('^nota_'), '^ *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *$'), ',', '.')
            AS DECIMAL(10, 6)
        ),
        data_carga,
        row_id
    FROM ombudsman_reports
)
SELECT * EXCLUDE (row_id)
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY ano, periodo, tipo_periodo, instituicao_financeira ORDER BY data_carga DESC, row_id
) = 1
