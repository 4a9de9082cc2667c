SELECT
    site.ano,
    site.periodo_extracao AS semestre,
    count(*) AS linhas_site,
    count(found) AS redundantes,
    linhas_site - redundantes AS complementares,
    complementares = 0 AS tudo_redundante
FROM dropped_consortium_complaints AS site
LEFT JOIN (
    SELECT DISTINCT ano, periodo_extracao, administradora_de_consorcio, true AS found FROM consortium_complaints
) AS loaded
    ON (loaded.ano, loaded.periodo_extracao, loaded.administradora_de_consorcio)
        IS NOT DISTINCT FROM (site.ano, site.periodo_extracao, site.administradora_de_consorcio)
GROUP BY site.ano, site.periodo_extracao
