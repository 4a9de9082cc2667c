SELECT
    path,
    arquivo,
    ano_pasta,
    tamanho,
    readable AS legivel,
    CASE WHEN readable THEN coalesce(array_to_string(cells, ';'), '') END AS cabecalho,
    linhas
FROM site_csv_files
