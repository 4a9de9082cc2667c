SELECT
    cells['ano'] AS ano,
    cells['semestre'] AS semestre,
    cells['cnpj_ac'] AS cnpj_ac,
    cells['administradora_de_consorcio'] AS administradora_de_consorcio,
    cells['irregularidade'] AS irregularidade,
    cells['quantidade_de_reclamacoes_reguladas_procedentes'] AS quantidade_de_reclamacoes_reguladas_procedentes,
    cells['quantidade_de_reclamacoes_reguladas_outras'] AS quantidade_de_reclamacoes_reguladas_outras,
    cells['quantidade_de_reclamacoes_nao_reguladas'] AS quantidade_de_reclamacoes_nao_reguladas,
    cells['quantidade_total_de_reclamacoes'] AS quantidade_total_de_reclamacoes,
    try_cast(regexp_extract(semestre, '[0-9]+') AS INT) AS semestre_num,
    arquivo_origem,
    data_carga,
    row_id
FROM site_csv_records
WHERE tipo_detectado = 'irregularidades_consorcios'
QUALIFY row_number() OVER (
    PARTITION BY ano, semestre_num, administradora_de_consorcio, irregularidade ORDER BY data_carga DESC, row_id
) = 1
