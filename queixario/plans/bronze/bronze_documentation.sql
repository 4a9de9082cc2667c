-- All columns but metadata, whose JSON layout is free.
WITH replies AS (
    SELECT path, try_cast(parsed AS JSON) AS parsed, try_cast(extracted AS JSON) AS extracted FROM document_replies
)
SELECT
    path,
    string_split(path, '/')[-1] AS file_name,
    octet_length(content) AS tamanho,
    extracted ->> 'tipo_documento' AS tipo_documento,
    extracted ->> 'resumo' AS resumo,
    extracted ->> 'metodologia' AS metodologia,
    CASE json_type(extracted, 'alteracoes') WHEN 'ARRAY' THEN json_array_length(extracted, 'alteracoes')::INT END
        AS qtd_alteracoes,
    CASE json_type(extracted, 'arquivos_descritos')
        WHEN 'ARRAY' THEN json_array_length(extracted, 'arquivos_descritos')::INT
    END AS qtd_arquivos_descritos,
    CASE WHEN parsed IS NOT NULL THEN json_type(parsed, 'error_status') IS NOT DISTINCT FROM 'NULL' END AS parse_ok
FROM site_files
LEFT JOIN replies USING (path)
WHERE path LIKE '%.pdf'
