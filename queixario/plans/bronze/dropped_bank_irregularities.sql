SELECT
    cells['ano'] AS ano,
    cells['trimestre'] AS trimestre,
    cells['categoria'] AS categoria,
    cells['tipo'] AS tipo,
    cells['cnpj_if'] AS cnpj_if,
    cells['instituicao_financeira'] AS instituicao_financeira,
    cells['irregularidade'] AS irregularidade,
    cells['quantidade_de_reclamacoes_procedentes'] AS quantidade_de_reclamacoes_procedentes,
    cells['quantidade_de_reclamacoes_reguladas_procedentes'] AS quantidade_de_reclamacoes_reguladas_procedentes,
    cells['quantidade_de_reclamacoes_reguladas_outras'] AS quantidade_de_reclamacoes_reguladas_outras,
    cells['quantidade_de_reclamacoes_nao_reguladas'] AS quantidade_de_reclamacoes_nao_reguladas,
    cells['quantidade_total_de_reclamacoes'] AS quantidade_total_de_reclamacoes,
    cells['quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas']
        AS quantidade_de_reclamacoes_reguladas_procedentes_extrapoladas,
    try_cast(regexp_extract(trimestre, '[0-9]+') AS INT) AS trimestre_num,
    arquivo_origem,
    data_carga,
    row_id
FROM site_csv_records
WHERE tipo_detectado = 'irregularidades_bancos'
QUALIFY row_number() OVER (
    PARTITION BY ano, trimestre_num, instituicao_financeira, irregularidade ORDER BY data_carga DESC, row_id
) = 1
