WITH files AS (
    SELECT
        path, ano_pasta, tipo_detectado, header, names, real_cells,
        count(*) OVER (PARTITION BY tipo_detectado) AS arquivos_do_tipo
    FROM site_csv_files
    WHERE readable
)
SELECT
    tipo_detectado,
    nome_original,
    names[list_position(header, nome_original)] AS coluna,
    count(DISTINCT path) AS arquivos,
    arquivos_do_tipo,
    min(ano_pasta) AS primeira_pasta,
    max(ano_pasta) AS ultima_pasta
FROM (SELECT *, unnest(real_cells) AS nome_original FROM files)
GROUP BY ALL
