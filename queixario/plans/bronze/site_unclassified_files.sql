-- All columns but motivo, which is free text.
SELECT * FROM site_file_classification WHERE tipo_detectado IN ('desconhecido', 'erro')
