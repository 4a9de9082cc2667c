-- The successful responses whose body is valid JSON.
SELECT * EXCLUDE (body), try_cast(try(decode(body)) AS JSON) AS document
FROM api_responses
WHERE status = 200 AND document IS NOT NULL
