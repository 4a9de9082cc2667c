SELECT * EXCLUDE (ano_extracao, path, row_id)
FROM dropped_consortium_complaints AS site
ANTI JOIN consortium_complaints AS loaded
    ON (loaded.ano, loaded.periodo_extracao, loaded.administradora_de_consorcio)
        IS NOT DISTINCT FROM (site.ano, site.periodo_extracao, site.administradora_de_consorcio)
QUALIFY row_number() OVER (
    PARTITION BY ano, periodo_extracao, administradora_de_consorcio ORDER BY data_carga DESC, row_id
) = 1
