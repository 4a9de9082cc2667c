SELECT
    ano,
    trimestre,
    CASE WHEN regexp_matches(categoria, '^(Top|Mais de quatro)') THEN 'Top' ELSE 'Demais' END AS categoria,
    COLUMNS(['tipo', 'cnpj_if', 'instituicao_financeira', 'indice']),
    coalesce(qtd_total_reclamacoes, qtd_total_reclamacoes_respondidas) AS qtd_reclamacoes,
    COLUMNS('reguladas(_procedentes|_outras)?$'),
    COLUMNS('clientes'),
    CASE WHEN qtd_total_clientes_ccs_scr > 0 THEN
        round((qtd_reclamacoes::HUGEINT * 1000000000 // qtd_total_clientes_ccs_scr)::DECIMAL(33, 0) * 0.001, 2)
    END::DECIMAL(27, 2) AS taxa_reclamacoes_por_milhao,
    row_number() OVER (
        PARTITION BY ano, trimestre
        ORDER BY qtd_reclamacoes DESC NULLS LAST, instituicao_financeira NULLS LAST
    )::INT AS ranking_periodo,
    tipo_instituicao,
    data_carga
FROM silver_bank_complaints
