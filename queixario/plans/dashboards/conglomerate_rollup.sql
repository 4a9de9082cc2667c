SELECT
    ano,
    trimestre,
    conglomerado,
    count(*) AS membros,
    try_cast(sum(qtd_total_respondidas) AS BIGINT) AS total_respondidas,
    try_cast(sum(qtd_procedentes) AS BIGINT) AS total_procedentes,
    first(instituicao_financeira ORDER BY qtd_procedentes DESC NULLS LAST, instituicao_financeira NULLS LAST)
        AS maior_membro
FROM silver_conglomerate_complaints
WHERE conglomerado <> ''
GROUP BY ALL
