-- The data records of successful CSV responses by column name. A lower row_id wins among those fetched together.
WITH csv_input AS (
    SELECT response_id AS id, body AS content
    FROM api_responses
    WHERE status = 200 AND endpoint IN ('bank_csv', 'consortium_csv')
)
SELECT
    endpoint,
    map_from_entries([(name, nullif(record[list_position(names, name)], '')) FOR name IN list_distinct(names)])
        AS cells,
    ano AS ano_extracao,
    periodicidade,
    periodo AS periodo_extracao,
    fetched_at AS data_carga,
    row_number() OVER (ORDER BY response_id, place) AS row_id
FROM (SELECT id, names, unnest(records) AS record, generate_subscripts(records, 1) AS place FROM csv_files)
JOIN api_responses ON response_id = id
