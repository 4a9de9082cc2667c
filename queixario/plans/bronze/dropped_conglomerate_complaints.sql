SELECT
    cells['ano'] AS ano,
    cells['trimestre'] AS trimestre,
    cells['categoria'] AS categoria,
    cells['tipo'] AS tipo,
    cells['cnpj_if'] AS cnpj_if,
    cells['conglomerado'] AS conglomerado,
    cells['instituicao_financeira'] AS instituicao_financeira,
    cells['indice'] AS indice,
    cells['quantidade_total_de_reclamacoes_respondidas'] AS quantidade_total_de_reclamacoes_respondidas,
    cells['quantidade_de_reclamacoes_procedentes'] AS quantidade_de_reclamacoes_procedentes,
    cells['quantidade_de_reclamacoes_procedentes_extrapoladas']
        AS quantidade_de_reclamacoes_procedentes_extrapoladas,
    cells['quantidade_total_de_reclamacoes_analisadas'] AS quantidade_total_de_reclamacoes_analisadas,
    try_cast(regexp_extract(trimestre, '[0-9]+') AS INT) AS trimestre_num,
    arquivo_origem,
    data_carga,
    row_id
FROM site_csv_records
WHERE tipo_detectado = 'reclamacoes_conglomerado'
QUALIFY row_number() OVER (
    PARTITION BY ano, trimestre_num, cnpj_if, instituicao_financeira ORDER BY data_carga DESC, row_id
) = 1
