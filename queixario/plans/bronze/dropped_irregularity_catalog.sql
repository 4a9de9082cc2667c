SELECT
    cells['ano'] AS ano,
    cells['trimestre'] AS trimestre,
    cells['semestre'] AS semestre,
    cells['tipo'] AS tipo,
    cells['irregularidade'] AS irregularidade,
    cells['aplicacao'] AS aplicacao,
    try_cast(regexp_extract(trimestre, '[0-9]+') AS INT) AS trimestre_num,
    try_cast(regexp_extract(semestre, '[0-9]+') AS INT) AS semestre_num,
    arquivo_origem,
    data_carga,
    row_id
FROM site_csv_records
WHERE tipo_detectado = 'tabela_irregularidades_bancos'
QUALIFY row_number() OVER (
    PARTITION BY ano, trimestre_num, tipo, irregularidade ORDER BY data_carga DESC, row_id
) = 1
