SELECT
    row_number() OVER (
        ORDER BY taxa_reclamacoes_por_milhao DESC, ano NULLS LAST, trimestre NULLS LAST,
            instituicao_financeira NULLS LAST
    )::INT AS posicao,
    ano, trimestre, instituicao_financeira, qtd_reclamacoes, qtd_total_clientes_ccs_scr, taxa_reclamacoes_por_milhao
FROM gold_complaint_ranking
WHERE categoria = 'Top' AND taxa_reclamacoes_por_milhao IS NOT NULL
QUALIFY posicao <= 15
