WITH profiles AS (
    SELECT {'type': typeof(min(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*))} AS '\0'
    FROM silver_bank_complaints
)
SELECT
    coluna,
    CASE profile.type
        WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(profile.type)
    END AS tipo_dado,
    profile.rows AS linhas,
    profile.rows - profile.filled AS nulos
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME coluna VALUE profile)
