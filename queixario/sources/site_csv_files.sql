-- The CSV files of the drop, read and typed.
WITH csv_input AS (SELECT path AS id, content FROM site_files WHERE path LIKE '%.csv')
SELECT
    file.*,
    path,
    received_at,
    octet_length(content) AS tamanho,
    string_split(path, '/')[-1] AS arquivo,
    string_split(path, '/')[-2] AS ano_pasta,
    len(records) AS linhas,
    [trim(cell, ' ') FOR cell IN real_cells] AS cells,
    CASE
        WHEN NOT readable THEN 'erro'
        WHEN cells @> ['Irregularidade', 'Instituição financeira'] THEN 'irregularidades_bancos'
        WHEN cells @> ['Irregularidade', 'Administradora de consórcio'] THEN 'irregularidades_consorcios'
        WHEN cells @> ['Irregularidade', 'Aplicação'] THEN 'tabela_irregularidades_bancos'
        WHEN cells @> ['Conglomerado'] THEN 'reclamacoes_conglomerado'
        WHEN cells @> ['Semestre', 'Administradora de consórcio'] THEN 'reclamacoes_consorcios'
        WHEN cells @> ['Trimestre', 'Instituição financeira'] THEN 'reclamacoes_bancos'
        ELSE 'desconhecido'
    END AS tipo_detectado
FROM csv_files AS file
JOIN site_files ON path = id
