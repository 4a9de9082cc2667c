-- The data records of the drop by column name. A lower row_id wins among records that arrived together.
SELECT
    tipo_detectado,
    map_from_entries([(name, nullif(record[list_position(names, name)], '')) FOR name IN list_distinct(names)])
        AS cells,
    arquivo AS arquivo_origem,
    received_at AS data_carga,
    path,
    row_number() OVER (ORDER BY path DESC, place) AS row_id
FROM (
    SELECT
        path, arquivo, received_at, tipo_detectado, names,
        unnest(records) AS record,
        generate_subscripts(records, 1) AS place
    FROM site_csv_files
)
