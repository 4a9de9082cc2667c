WITH sightings (tabela, ano, periodo, firm, source) AS (
    SELECT 'bank_complaints', ano, trimestre, instituicao_financeira, 'api' FROM silver_bank_complaints
    UNION ALL
    SELECT 'bank_complaints', ano, trimestre, instituicao_financeira, 'site' FROM clean_dropped_bank_complaints
    UNION ALL
    SELECT 'consortium_complaints', ano, semestre, administradora, 'api' FROM silver_consortium_complaints
    UNION ALL
    SELECT 'consortium_complaints', ano, semestre, administradora, 'site' FROM clean_dropped_consortium_complaints
)
SELECT
    tabela,
    ano,
    periodo,
    count(*) FILTER (sources = ['api', 'site']) AS em_ambas,
    count(*) FILTER (sources = ['api']) AS so_na_api,
    count(*) FILTER (sources = ['site']) AS so_no_site
FROM (SELECT tabela, ano, periodo, firm, list(source ORDER BY source) AS sources FROM sightings GROUP BY ALL)
GROUP BY ALL
