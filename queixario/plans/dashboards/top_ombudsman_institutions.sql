WITH graded AS (
    SELECT
        lower(regexp_replace(strip_accents(
            replace(regexp_replace(instituicao_financeira, '(?i)^ouvidoria +', ''), ' (conglomerado)', '')
        ), '[^A-Za-z0-9]+', '', 'g')) AS folded,
        if(folded = '', instituicao_financeira, folded) AS firm,
        *
    FROM silver_ombudsman
    WHERE instituicao_financeira <> '' AND nota_final IS NOT NULL
),
spellings AS (
    SELECT firm, instituicao_financeira, count(*) AS reports, sum(nota_final) AS points FROM graded GROUP BY ALL
),
firms AS (
    SELECT
        first(instituicao_financeira ORDER BY reports DESC, instituicao_financeira) AS name,
        sum(reports)::BIGINT AS periods,
        (sum(points) * 1000000)::HUGEINT AS millionths
    FROM spellings
    GROUP BY firm
)
SELECT
    row_number() OVER (ORDER BY periods < 4, millionths * 1000000000000 // periods DESC, periods DESC, name)::INT
        AS posicao,
    name AS instituicao_financeira,
    periods AS periodos_avaliados,
    round((millionths // periods)::DECIMAL(30, 0) * 0.000001, 2)::DECIMAL(7, 2) AS nota_final_media
FROM firms
QUALIFY posicao <= 15
