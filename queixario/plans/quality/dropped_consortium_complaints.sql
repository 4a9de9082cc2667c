SELECT
    cells['ano'] AS ano,
    cells['semestre'] AS semestre,
    cells['cnpj_ac'] AS cnpj_ac,
    cells['administradora_de_consorcio'] AS administradora_de_consorcio,
    cells['indice'] AS indice,
    cells['quantidade_de_reclamacoes_reguladas_procedentes'] AS quantidade_de_reclamacoes_reguladas_procedentes,
    cells['quantidade_de_reclamacoes_reguladas_outras'] AS quantidade_de_reclamacoes_reguladas_outras,
    cells['quantidade_de_reclamacoes_nao_reguladas'] AS quantidade_de_reclamacoes_nao_reguladas,
    cells['quantidade_total_de_reclamacoes'] AS quantidade_total_de_reclamacoes,
    cells['quantidade_de_clientes_consorciados'] AS quantidade_de_clientes_consorciados,
    try_cast(regexp_extract(ano, '^ *[+-]?[0-9]+ *$') AS INT) AS ano_extracao,
    try_cast(regexp_extract(semestre, '[0-9]+') AS INT) AS periodo_extracao,
    arquivo_origem,
    data_carga,
    path,
    row_id
FROM site_csv_records
WHERE tipo_detectado = 'reclamacoes_consorcios'
