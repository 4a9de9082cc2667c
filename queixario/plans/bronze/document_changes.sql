WITH replies AS (
    SELECT path, try_cast(extracted AS JSON) AS document, json_extract(document, '$.alteracoes[*]') AS entries
    FROM document_replies
)
SELECT
    path,
    posicao::INT AS posicao,
    document ->> 'tipo_documento' AS tipo_documento,
    entry ->> 'data' AS data_alteracao,
    entry ->> 'descricao' AS descricao
FROM (SELECT path, document, unnest(entries) AS entry, generate_subscripts(entries, 1) AS posicao FROM replies)
