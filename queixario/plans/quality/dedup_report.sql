WITH counts (tabela, linhas, originals, mantidas) AS (
    SELECT 'bank_complaints', count(*), count(DISTINCT row_id),
        (SELECT count(*) FROM silver_bank_complaints)
    FROM bank_complaints
    UNION ALL
    SELECT 'ombudsman_reports', count(*), count(DISTINCT row_id),
        (SELECT count(*) FROM silver_ombudsman)
    FROM ombudsman_reports
    UNION ALL
    SELECT 'consortium_complaints', count(*), count(DISTINCT row_id),
        (SELECT count(*) FROM silver_consortium_complaints)
    FROM consortium_complaints
    UNION ALL
    SELECT 'bank_irregularities', count(*), count(DISTINCT row_id),
        (SELECT count(*) FROM silver_bank_irregularities)
    FROM bank_irregularities
    UNION ALL
    SELECT 'consortium_irregularities', count(*), count(DISTINCT row_id),
        (SELECT count(*) FROM silver_consortium_irregularities)
    FROM consortium_irregularities
    UNION ALL
    SELECT 'conglomerate_complaints', count(*), count(DISTINCT row_id),
        (SELECT count(*) FROM silver_conglomerate_complaints)
    FROM conglomerate_complaints
    UNION ALL
    SELECT 'irregularity_catalog', count(*), count(DISTINCT row_id),
        (SELECT count(*) FROM silver_irregularity_catalog)
    FROM irregularity_catalog WHERE trim(irregularidade, ' ') <> ''
)
SELECT tabela, linhas, linhas - originals AS repetidas, originals - mantidas AS substituidas, mantidas FROM counts
