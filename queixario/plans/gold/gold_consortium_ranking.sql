SELECT
    * EXCLUDE (ano_extracao, periodo_extracao, data_carga),
    CASE WHEN qtd_clientes_consorciados > 0 THEN
        round((qtd_total_reclamacoes::HUGEINT * 1000000000 // qtd_clientes_consorciados)::DECIMAL(33, 0) * 0.001, 2)
    END::DECIMAL(27, 2) AS taxa_reclamacoes_por_milhao,
    row_number() OVER (
        PARTITION BY ano, semestre
        ORDER BY qtd_total_reclamacoes DESC NULLS LAST, administradora NULLS LAST
    )::INT AS ranking_volume,
    row_number() OVER (
        PARTITION BY ano, semestre
        ORDER BY indice DESC NULLS LAST, administradora NULLS LAST
    )::INT AS ranking_indice,
    data_carga
FROM silver_consortium_complaints
