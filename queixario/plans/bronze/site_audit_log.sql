-- All columns but the time of the run.
SELECT
    path,
    arquivo,
    ano_pasta,
    tipo_detectado,
    linhas,
    CASE tipo_detectado WHEN 'desconhecido' THEN 'nao_classificado' WHEN 'erro' THEN 'erro' ELSE 'processado' END
        AS status
FROM site_csv_files
