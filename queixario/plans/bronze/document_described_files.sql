SELECT
    trim(entry ->> 'nome', ' ') AS nome,
    trim(entry ->> 'periodicidade', ' ') AS periodicidade,
    count(*) AS mencoes,
    count(DISTINCT path) AS documentos,
    min(path) AS primeiro_documento
FROM document_replies, unnest(json_extract(try_cast(extracted AS JSON), '$.arquivos_descritos[*]')) AS entries (entry)
WHERE nome <> ''
GROUP BY ALL
