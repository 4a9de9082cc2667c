SELECT
    instituicao_financeira,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2024 AND trimestre = 1) AS BIGINT) AS procedentes_2024_t1,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2024 AND trimestre = 2) AS BIGINT) AS procedentes_2024_t2,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2024 AND trimestre = 3) AS BIGINT) AS procedentes_2024_t3,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2024 AND trimestre = 4) AS BIGINT) AS procedentes_2024_t4,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2025 AND trimestre = 1) AS BIGINT) AS procedentes_2025_t1,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2025 AND trimestre = 2) AS BIGINT) AS procedentes_2025_t2,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2025 AND trimestre = 3) AS BIGINT) AS procedentes_2025_t3,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2025 AND trimestre = 4) AS BIGINT) AS procedentes_2025_t4,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2026 AND trimestre = 1) AS BIGINT) AS procedentes_2026_t1,
    try_cast(sum(qtd_procedentes) FILTER (ano = 2026 AND trimestre = 2) AS BIGINT) AS procedentes_2026_t2,
    try_cast(sum(qtd_procedentes) FILTER (
        (ano IN (2024, 2025) AND trimestre BETWEEN 1 AND 4 OR ano = 2026 AND trimestre IN (1, 2)) IS NOT TRUE
    ) AS BIGINT) AS procedentes_outros,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes
FROM silver_bank_irregularities
GROUP BY ALL
