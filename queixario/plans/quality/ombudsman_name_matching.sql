-- By comparing every pair of names. Stripping accents stands in for NFKD, which DuckDB lacks.
WITH known AS (
    SELECT DISTINCT replace(trim(instituicao_financeira, ' '), ' (conglomerado)', '') AS name
    FROM bank_complaints
    WHERE trim(instituicao_financeira, ' ') <> ''
),
unmatched AS (
    SELECT trim(instituicao_financeira, ' ') AS name FROM ombudsman_reports WHERE name <> ''
    EXCEPT
    SELECT name FROM known
),
folded AS (
    SELECT
        *,
        lower(regexp_replace(strip_accents(replace(name, ' (conglomerado)', '')), '[^A-Za-z0-9]', '', 'g')) AS form
    FROM (SELECT name, true AS is_known FROM known UNION ALL SELECT name, false FROM unmatched)
)
SELECT
    wanted.name AS nome_ouvidoria,
    first(candidate.name ORDER BY levenshtein(wanted.form, candidate.form), candidate.name) AS nome_reclamacoes,
    min(levenshtein(wanted.form, candidate.form))::INT AS distancia,
    count(candidate.name) AS candidatos
FROM (SELECT * FROM folded WHERE NOT is_known) AS wanted
LEFT JOIN (SELECT * FROM folded WHERE is_known AND form <> '') AS candidate
    ON wanted.form <> '' AND levenshtein(wanted.form, candidate.form) <= 1
GROUP BY ALL
