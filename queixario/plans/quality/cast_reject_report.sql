WITH raw_rows AS (
    SELECT 'bank_complaints' AS tabela, * FROM bank_complaints
    UNION ALL BY NAME
    SELECT 'ombudsman_reports' AS tabela, * EXCLUDE (ano) FROM ombudsman_reports
    UNION ALL BY NAME
    SELECT 'consortium_complaints' AS tabela, * FROM consortium_complaints
    UNION ALL BY NAME
    SELECT 'bank_irregularities' AS tabela, * FROM bank_irregularities
    UNION ALL BY NAME
    SELECT 'consortium_irregularities' AS tabela, * FROM consortium_irregularities
    UNION ALL BY NAME
    SELECT 'conglomerate_complaints' AS tabela, * FROM conglomerate_complaints
    UNION ALL BY NAME
    SELECT 'irregularity_catalog' AS tabela, * FROM irregularity_catalog
),
checked AS (
    SELECT tabela, row_id, COLUMNS('^(ano|trimestre|semestre|indice|quantidade_.*|tempo_.*|nota_.*)$') FROM raw_rows
),
cells AS (UNPIVOT checked ON COLUMNS(* EXCLUDE (tabela, row_id)) INTO NAME coluna VALUE valor)
SELECT DISTINCT tabela, row_id, coluna, valor
FROM cells
WHERE trim(valor, ' ') <> '' AND CASE
    WHEN coluna = 'ano' THEN try_cast(regexp_extract(valor, '^ *[+-]?[0-9]+ *$') AS INT) IS NULL
    WHEN coluna LIKE 'quantidade%' THEN try_cast(regexp_extract(valor, '^ *[+-]?[0-9]+ *$') AS BIGINT) IS NULL
    WHEN coluna LIKE '%mestre' AND tabela IN ('bank_complaints', 'consortium_complaints')
        THEN NOT regexp_matches(valor, '^[0-9]')
    WHEN coluna LIKE '%mestre' THEN try_cast(regexp_extract(valor, '[0-9]+') AS INT) IS NULL
    WHEN coluna = 'indice' THEN try_cast(
        replace(regexp_extract(replace(trim(valor, ' '), '.', ''), '^[+-]?([0-9]+,?[0-9]*|,[0-9]+)$'), ',', '.')
        AS DECIMAL(10, 2)
    ) IS NULL
    ELSE try_cast(
        replace(regexp_extract(valor, '^ *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+) *$'), ',', '.') AS DECIMAL(10, 6)
    ) IS NULL
END
