WITH RECURSIVE uses AS (
    SELECT instituicao_financeira AS name, cnpj_if, qtd_reclamacoes FROM gold_complaint_ranking WHERE name <> ''
),
links AS (SELECT DISTINCT name, cnpj_if FROM uses),
reachable (name, other) AS (
    SELECT name, name FROM links
    UNION
    SELECT reachable.name, there.name
    FROM reachable
    JOIN links AS here ON here.name = reachable.other
    JOIN links AS there ON there.cnpj_if = here.cnpj_if
),
membership AS (SELECT name, min(other) AS entidade FROM reachable GROUP BY ALL),
totals AS (
    SELECT
        entidade,
        count(DISTINCT name) AS qtd_nomes,
        count(DISTINCT cnpj_if) AS qtd_cnpjs,
        try_cast(sum(qtd_reclamacoes) AS BIGINT) AS total_reclamacoes
    FROM uses
    JOIN membership USING (name)
    GROUP BY ALL
)
SELECT name AS instituicao_financeira, totals.* FROM membership JOIN totals USING (entidade)
