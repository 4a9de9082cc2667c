SELECT
    fetched_at::DATE::TIMESTAMP AS dia,
    endpoint,
    count(*) AS respostas,
    count(*) FILTER (status = 200 AND size > 0) AS com_conteudo,
    count(*) FILTER (status = 204 OR status = 200 AND size = 0) AS vazias,
    respostas - com_conteudo - vazias AS falhas,
    sum(size)::BIGINT AS total_bytes
FROM (SELECT *, coalesce(octet_length(body), 0) AS size FROM api_responses)
GROUP BY dia, endpoint
