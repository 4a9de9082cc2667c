SELECT
    site.ano,
    site.periodo_extracao AS trimestre,
    count(*) AS linhas_site,
    count(found) AS redundantes,
    linhas_site - redundantes AS complementares,
    complementares = 0 AS tudo_redundante
FROM dropped_bank_complaints AS site
LEFT JOIN (
    SELECT DISTINCT ano, periodo_extracao, instituicao_financeira, true AS found FROM bank_complaints
) AS loaded
    ON (loaded.ano, loaded.periodo_extracao, loaded.instituicao_financeira)
        IS NOT DISTINCT FROM (site.ano, site.periodo_extracao, site.instituicao_financeira)
GROUP BY site.ano, site.periodo_extracao
