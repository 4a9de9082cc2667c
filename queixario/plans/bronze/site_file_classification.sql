-- All columns but motivo, which is free text.
SELECT path, tipo_detectado, linhas FROM site_csv_files
