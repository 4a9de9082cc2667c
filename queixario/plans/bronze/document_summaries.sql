SELECT file_name, path, tipo_documento, resumo FROM bronze_documentation WHERE resumo IS NOT NULL
