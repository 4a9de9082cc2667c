SELECT
    cells['ano'] AS ano,
    cells['trimestre'] AS trimestre,
    cells['categoria'] AS categoria,
    cells['tipo'] AS tipo,
    cells['cnpj_if'] AS cnpj_if,
    cells['instituicao_financeira'] AS instituicao_financeira,
    cells['indice'] AS indice,
    cells['quantidade_de_reclamacoes_reguladas_procedentes'] AS quantidade_de_reclamacoes_reguladas_procedentes,
    cells['quantidade_de_reclamacoes_reguladas_outras'] AS quantidade_de_reclamacoes_reguladas_outras,
    cells['quantidade_de_reclamacoes_nao_reguladas'] AS quantidade_de_reclamacoes_nao_reguladas,
    cells['quantidade_total_de_reclamacoes'] AS quantidade_total_de_reclamacoes,
    cells['quantidade_total_de_clientes_ccs_e_scr'] AS quantidade_total_de_clientes_ccs_e_scr,
    cells['quantidade_de_clientes_ccs'] AS quantidade_de_clientes_ccs,
    cells['quantidade_de_clientes_scr'] AS quantidade_de_clientes_scr,
    cells['quantidade_de_clientes_fgc'] AS quantidade_de_clientes_fgc,
    cells['quantidade_total_de_reclamacoes_respondidas'] AS quantidade_total_de_reclamacoes_respondidas,
    cells['quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas']
        AS quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas,
    cells['quantidade_de_reclamacoes_procedentes'] AS quantidade_de_reclamacoes_procedentes,
    cells['quantidade_de_reclamacoes_procedentes_extrapoladas']
        AS quantidade_de_reclamacoes_procedentes_extrapoladas,
    cells['quantidade_total_de_reclamacoes_analisadas'] AS quantidade_total_de_reclamacoes_analisadas,
    try_cast(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INT) AS ano_extracao,
    try_cast(regexp_extract(trimestre, '[0-9]+') AS INT) AS periodo_extracao,
    'Bancos e financeiras' AS tipo_instituicao,
    arquivo_origem,
    data_carga,
    path,
    row_id
FROM site_csv_records
WHERE tipo_detectado = 'reclamacoes_bancos'
