SELECT * EXCLUDE (ano_extracao, tipo_instituicao, path, row_id)
FROM dropped_bank_complaints AS site
ANTI JOIN bank_complaints AS loaded
    ON (loaded.ano, loaded.periodo_extracao, loaded.instituicao_financeira)
        IS NOT DISTINCT FROM (site.ano, site.periodo_extracao, site.instituicao_financeira)
QUALIFY row_number() OVER (
    PARTITION BY ano, periodo_extracao, instituicao_financeira ORDER BY data_carga DESC, row_id
) = 1
