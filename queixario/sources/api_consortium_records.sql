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
    ano_extracao,
    periodo_extracao,
    data_carga,
    periodicidade,
    row_id
FROM api_csv_records AS record
SEMI JOIN consortium_period_discovery AS offer
    ON offer.ano = ano_extracao AND offer.periodo = periodo_extracao AND offer.periodicidade = record.periodicidade
WHERE endpoint = 'consortium_csv'
