WITH entries AS (SELECT * FROM site_audit_log)
SELECT
    'tipo' AS agrupamento, tipo_detectado, status, NULL AS ano_pasta,
    count(*) AS arquivos, sum(linhas)::BIGINT AS linhas
FROM entries
GROUP BY tipo_detectado, status
UNION ALL
SELECT 'ano', NULL, NULL, ano_pasta, count(*), sum(linhas)::BIGINT
FROM entries
GROUP BY ano_pasta
