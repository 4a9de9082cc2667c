SELECT
    * EXCLUDE (data_carga) REPLACE (CASE WHEN categoria LIKE 'Top%' THEN 'Top' ELSE 'Demais' END AS categoria),
    row_number() OVER (
        PARTITION BY ano, periodo, tipo_periodo
        ORDER BY nota_final DESC NULLS LAST, instituicao_financeira NULLS LAST
    )::INT AS ranking_nota,
    row_number() OVER (
        PARTITION BY ano, periodo, tipo_periodo
        ORDER BY qtd_reclamacoes_proc_ouvidoria DESC NULLS LAST, instituicao_financeira NULLS LAST
    )::INT AS ranking_volume_reclamacoes,
    data_carga
FROM silver_ombudsman
